"""Jobs that ingest stored web pages and export files into tables."""
