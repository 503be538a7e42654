"""Jobs that clean, deduplicate and profile the source sheets before a load."""
