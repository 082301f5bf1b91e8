"""Whole jobs: ingest deliveries, replicate years, detect anomalies, refresh end to end."""
