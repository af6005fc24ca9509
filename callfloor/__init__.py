"""Contact-center analytics on Spark: call-log cleaning, anonymization, attendance and KPIs."""

__version__ = "0.2.0"
