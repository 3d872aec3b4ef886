"""Row-level column expressions for plays, built entirely from native Spark functions.

Every Column operation is a JVM call, and incremental jobs rebuild the same query plan for every
batch. The larger expressions are therefore built once per rule set and cached.
"""
