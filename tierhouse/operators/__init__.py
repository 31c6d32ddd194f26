"""Reusable DataFrame transformations that do not depend on table paths or the current time."""
