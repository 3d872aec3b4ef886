"""Named jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write intermediate tables, feeds or models use a new directory under the cluster's
`spark.checkpoint.dir`. To choose the location, call the underlying classes and functions directly.
"""
