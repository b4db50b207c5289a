"""Models trained on the logs with Spark."""
