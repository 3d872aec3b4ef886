"""Read the Parquet input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lastfive.sources.schemas import TABLES, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")
