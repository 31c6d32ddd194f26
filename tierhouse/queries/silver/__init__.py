"""Jobs that merge, rebuild and repair the silver tables."""
