"""Structured Streaming jobs.

Each ``start_*`` function starts a job on live streams. A corresponding function that takes
``(spark, data_dir)`` replays stored tables through the same job and returns its output.
"""
