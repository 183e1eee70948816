"""Reports for the four dashboard pages, built from the metric tables."""
