"""Sources: landed tables, text and delimited files, JSON lines, message topics, and
typed ingest of delimited records with a quarantine."""
