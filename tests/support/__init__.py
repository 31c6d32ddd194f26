"""Test helpers: small tables, edge-case exports, a row-by-row reference model and assertions."""
