"""Sinks: append by column name, replace a table or a slice of it, empty issue tables,
and write attachment blobs to shared storage."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize
from .tables import table_path


def align_to(rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Rows matched to target columns by name; target columns the rows lack take their
    default (NULL when none).  Columns the target lacks are an error."""
    extra = set(rows.columns) - set(schema.fieldNames())
    if extra:
        raise ValueError(f"columns not in the target: {sorted(extra)}")
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def sink_append(rows: DataFrame, location: str, table: str, fmt: str = "parquet",
                defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Append rows to an existing table by column name and return the table read back."""
    spark = rows.sparkSession
    path = table_path(location, table, fmt)
    schema = spark.read.format(fmt).load(path).schema
    align_to(rows, schema, defaults).write.mode("append").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def sink_replace_table(rows: DataFrame, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Replace a whole table with ``rows`` and return it read back.

    Rows are materialized first, so they may be derived from the table they replace.
    """
    spark = rows.sparkSession
    path = table_path(location, table, fmt)
    materialize(rows).write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column) -> DataFrame:
    """Target rows outside ``predicate`` (NULL counts as outside) plus the replacement rows."""
    return target.filter(~F.coalesce(predicate, F.lit(False))).unionByName(rows)


def sink_replace_where(rows: DataFrame, location: str, table: str, predicate: Column,
                       fmt: str = "parquet") -> DataFrame:
    """Replace the slice of a table selected by ``predicate`` and return the table read back."""
    spark = rows.sparkSession
    path = table_path(location, table, fmt)
    target = spark.read.format(fmt).load(path)
    return sink_replace_table(replace_where(target, rows.select(*target.columns), predicate),
                              location, table, fmt)


def clean_target(spark: SparkSession, location: str, names: Iterable[str],
                 fmt: str = "parquet") -> DataFrame:
    """Empty the named tables, keeping their schemas; returns ``(table, rows)`` read back."""
    counts = []
    for name in names:
        path = table_path(location, name, fmt)
        schema = spark.read.format(fmt).load(path).schema
        spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(path)
        counts.append((name, spark.read.format(fmt).load(path).count()))
    return spark.createDataFrame(counts, "table string, rows long")


def write_tables(tables: Mapping[str, DataFrame], location: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write each table to ``<location>/<name>.<fmt>`` in the given order (parents first)."""
    for name, df in tables.items():
        df.write.mode(mode).format(fmt).save(table_path(location, name, fmt))


_MANIFEST = "id long, path string, bytes long, ok boolean"


def arrow_uri(root: str) -> str:
    """``root`` as pyarrow names it: it knows the schemes that Hadoop has for S3 only as ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", root)


def _file_writer(root: str):
    """Executor-side writer: the first (lowest id) row of each path is written through a
    uniquely named temporary file renamed into place, so a retried task never leaves a
    partial file; later rows of the same path and failures are reported ``ok = false``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        # A URI of any scheme (``file:/``, ``hdfs://``, ``s3://``) names its own file
        # system; a bare path is local to the executor and made absolute first.
        has_scheme = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root) is not None
        filesystem, base = pafs.FileSystem.from_uri(root if has_scheme else os.path.abspath(root))
        last_path = None
        for batch in batches:
            ids, paths, sizes, oks = [], [], [], []
            cols = batch.to_pydict()
            for fid, path, content in zip(cols["id"], cols["path"], cols["content"]):
                if content is None:
                    continue
                ok, size = False, None
                if path != last_path:
                    last_path = path
                    dest = f"{base}/{path}"
                    tmp = f"{dest}.{uuid.uuid4().hex}.part"
                    try:
                        filesystem.create_dir(dest.rsplit("/", 1)[0], recursive=True)
                        with filesystem.open_output_stream(tmp) as out:
                            out.write(content)
                        filesystem.move(tmp, dest)
                        ok, size = True, len(content)
                    except OSError:
                        ok = False
                        if filesystem.get_file_info(tmp).is_file:  # the part written so far
                            filesystem.delete_file(tmp)
                ids.append(fid), paths.append(path), sizes.append(size), oks.append(ok)
            yield pa.RecordBatch.from_pydict(
                {"id": pa.array(ids, pa.int64()), "path": pa.array(paths, pa.string()),
                 "bytes": pa.array(sizes, pa.int64()), "ok": pa.array(oks, pa.bool_())})
    return write


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` with its file system named: a bare path lies on the cluster's default one, where
    Spark writes its tables, and not on each executor's own disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString()


def sink_attachment_files(files: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write each blob (``id, path, content``) to ``root/path`` and return the manifest
    ``id, path, bytes, ok``.

    Rows are hash-partitioned by path and sorted by (path, id) so that one task owns each
    path and the lowest id wins; blobs cross one shuffle and are written in Arrow
    batches on the executors.  Rows without content are neither written nor listed.
    """
    staged = (files.select("id", "path", "content").filter(F.col("content").isNotNull())
              .repartition(*([partitions] if partitions else []), "path").sortWithinPartitions("path", "id"))
    return staged.mapInArrow(_file_writer(arrow_uri(qualified(files.sparkSession, root))), _MANIFEST)
