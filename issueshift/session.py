"""Session helpers: sensible defaults and the shared materialization folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "issueshift",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off.

    ``checkpoint_dir`` is only applied when the cluster has not named one already.  The number of
    shuffle partitions is left to the cluster's setting, which adaptive execution merges to fit
    the data, unless the caller gives one.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder for materialized intermediates (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs materialize key maps there so that "
            "lost executors do not force recomputation of the whole lineage")
    return folder


#: Folders that ``materialize`` made and nothing has removed yet.
_made: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it to the shared checkpoint folder.

    The rows are written as a Parquet table in a new folder of their own (one job,
    columnar and compressed) and read back, so every consumer sees the same rows even
    if executors are lost later.
    """
    folder = f"{shared_folder(df.sparkSession).rstrip('/')}/issueshift-{uuid.uuid4().hex}"
    _made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what ``materialize`` writes inside the block when it ends.

    For jobs that have written their results by then; frames built inside cannot be read later.
    """
    first = len(_made)
    try:
        yield
    finally:
        jvm = spark.sparkContext._jvm
        for folder in _made[first:]:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del _made[first:]
