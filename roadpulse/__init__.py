"""Vehicle telemetry on Spark: publishing, enrichment, alerts, anomalies and fleet reports."""
