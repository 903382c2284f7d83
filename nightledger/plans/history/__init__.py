"""Jobs that build, update and analyze the daily table."""
