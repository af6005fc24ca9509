"""Named reports. Each is a function that takes a SparkSession and a directory of Parquet tables."""
