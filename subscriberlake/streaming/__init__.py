"""Revenue topic ingestion with Structured Streaming."""
