"""Column expression helpers. They take and return columns and never trigger a Spark job."""
