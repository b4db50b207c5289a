"""App-log collection and daily-active-device analytics on PySpark."""
