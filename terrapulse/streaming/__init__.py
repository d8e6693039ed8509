"""Structured Streaming ingestion of event deliveries and incremental
aggregates that stay exact under revisions and late rows."""
