"""Column expressions and small per-value helpers. Nothing here reads, writes or shuffles data."""
