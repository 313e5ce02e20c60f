"""Scratch storage for intermediate results, kept in the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for tables made up mostly of IDs, which compress poorly with Spark's default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_temporary_folders: ContextVar[list[Location] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """Return a new, unique path in the shared directory."""
    return get_shared_folder(spark) / "tillhouse" / f"{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet with the given writer ``options`` and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer accurate
    size statistics, so it broadcasts the table only if it really is small.
    """
    output_dir = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**options or {}).parquet(output_dir.path)
    if (temp_dirs := _temporary_folders.get()) is not None:
        temp_dirs.append(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete everything :func:`materialize` wrote in the block, so long-running jobs do not leak storage."""
    temp_dirs: list[Location] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
