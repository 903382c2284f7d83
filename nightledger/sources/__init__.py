"""Readers and writers for input tables, export files, CSV deliveries and resumable outputs."""
