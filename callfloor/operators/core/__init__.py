"""Skew-resistant joins, running totals, timelines and graph traversals."""
