"""Reports on the silver star schema."""
