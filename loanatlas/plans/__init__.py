"""Batch jobs that read their sources, apply operators and publish to a warehouse."""
