"""Structured Streaming jobs: continuous ingest, request checks, forecasts and monitoring."""
