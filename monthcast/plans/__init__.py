"""End-to-end plans: stored tables, ingest, training, forecasting and monitoring."""
