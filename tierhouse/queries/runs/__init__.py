"""End-to-end pipeline runs across all layers."""
