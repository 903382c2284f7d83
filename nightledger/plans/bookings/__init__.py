"""Jobs that process the exported booking rows."""
