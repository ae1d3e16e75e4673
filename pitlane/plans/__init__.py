"""Reports, dashboards, searches, account and write jobs over typed tables."""
