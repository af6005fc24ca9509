"""Forecasts, predictions and anomaly scores fitted with Spark aggregations."""
