"""Shared working storage that is accessible to all executors and survives executor loss."""

import atexit
import pickle
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lastfive.session import setting
from lastfive.sources.files import hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only a local session may leave it unset; it then uses a temporary directory removed at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lastfive-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for one run's tables, feeds or models."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as a new Parquet table, by default in the shared directory, and read it back.

    The shuffle files are not needed after the write, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = path or new_folder(spark, "table")
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch directory that is deleted on exit. Write persistent data elsewhere."""
    scratch_dir = new_folder(spark, purpose)
    try:
        yield scratch_dir
    finally:
        file_system, path = hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `store` whose tables are deleted when the context exits."""
    with scratch_folder(spark, "scratch") as scratch_dir:
        yield lambda df: store(df, f"{scratch_dir}/{uuid.uuid4().hex}")


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its code is serialized with each task.

    Executors then need only numpy, pandas and pyarrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object, with its class if `register_module_by_value` covers it."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


class _PickleByValueWrapper:
    """Serializes an object with cloudpickle and unpickles as that object.

    Broadcasts use standard pickle, which only serializes classes by reference.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
