"""Column expression helpers. Each builds a column from other columns without triggering a Spark job."""
