"""Data quality checks for keys, validity intervals, the calendar and loads."""
