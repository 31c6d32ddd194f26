"""Jobs that repair or rebuild tables."""
