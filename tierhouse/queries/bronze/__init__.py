"""Jobs that refresh the bronze tables."""
