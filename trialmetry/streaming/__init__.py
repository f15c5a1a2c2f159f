"""Structured Streaming jobs over the live feeds.

Each ``start_*`` function takes streaming DataFrames and a target folder for its checkpoint and
tables, and returns the running queries. Restarting with the same target resumes from the checkpoint
without data loss or duplicates. The matching ``read_*`` function returns the result.
"""
