"""Jobs that inspect landing zone files without loading them."""
