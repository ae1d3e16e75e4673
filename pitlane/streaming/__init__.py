"""Continuously running jobs built on Structured Streaming."""
