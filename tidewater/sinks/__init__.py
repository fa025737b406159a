"""Delivery: files, CSV tables, JDBC tables, document indexes, message topics and
chunked sends, with exactly-once or idempotent variants for streams."""
