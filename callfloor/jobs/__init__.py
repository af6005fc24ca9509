"""Batch jobs that read files, apply operators and store the results."""
