"""Change data capture (CDC) jobs that compute and apply changes between extracts."""
