"""Readers and writers for crawled pages, CSV exports, Parquet tables and tables upserted by key."""
