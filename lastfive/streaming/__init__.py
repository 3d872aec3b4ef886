"""Structured Streaming jobs over live plays, revisions and delivery directories.

Each job is a class that stores its tables and its streaming checkpoint under one path. `start`
takes streaming DataFrames from any source and returns the running query; its keyword arguments are
passed to `DataStreamWriter.trigger`. Restarting on the same path resumes without data loss or
duplicates. The tables and the checkpoint share batch IDs, so keep them together.
"""
