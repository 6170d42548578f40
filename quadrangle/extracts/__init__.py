"""Ingestion of source files into typed records: scanning, casting, cleaning and deduplication."""
