"""Reports on alerts, driving, fleet activity and data quality."""
