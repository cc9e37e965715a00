"""Jobs that change stored tables: ingest, merges, retention, accounting and reports."""
