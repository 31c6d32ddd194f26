"""Batch jobs that apply operators to warehouse tables and commit the results."""
