"""Scans, typed loaders, the warehouse build and report export."""
