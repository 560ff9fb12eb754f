"""Incremental jobs on Structured Streaming: file ingestion, cleaning and the daily KPI."""
