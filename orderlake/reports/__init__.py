"""Dashboard metrics. Each report takes a SparkSession and either an extract directory or a data lake root."""
