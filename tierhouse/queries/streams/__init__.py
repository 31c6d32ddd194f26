"""Streaming jobs that use stored tables as their source."""
