"""Approximate statistics for monitoring and tuning the warehouse."""
