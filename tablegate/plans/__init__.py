"""Built-in jobs and reports. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""
