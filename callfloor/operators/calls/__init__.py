"""Cleaning, auditing and metrics for the call log."""
