"""Appending loads that can be taken up again after they stopped.

A job adds rows to many tables of a stored database, and no file system changes them all at once.  So
the rows are first written to a folder of their own inside the database, ``_loads/<load>/<table>``.
When all are there, a journal file says so, and only then do their files move into the tables, one after
the other.  A move happens once: a load that stops on the way leaves each row either in its table or
still in the folder, and :func:`finish_loads` moves the rest.  Keys that the job gave out are in those
rows, so what is written before and after a stop fits together.

A load that stops before its journal is written has changed nothing; its folder can be deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from .sinks import align_to
from .tables import existing_tables, table_path

#: Called after each file that reaches its table, with the table's name and the file's.
Progress = Callable[[str, str], None]

FOLDER = "_loads"
JOURNAL, DONE = "journal.json", "done"


class _Files:
    """The few operations on files that a load needs, on whatever file system holds the database."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Names in a folder without those that Spark ignores, sorted; none if it does not exist."""
        if not self.exists(folder):
            return []
        found = (status.getPath().getName() for status in self._fs.listStatus(self._path(folder)))
        return sorted(name for name in found if name[0] not in "_.")

    def write(self, path: str, text: str) -> None:
        """Write a small file that is either whole or not there."""
        part = f"{path}.part"
        out = self._fs.create(self._path(part), True)
        out.write(bytearray(text.encode()))
        out.close()
        self.move(part, path)

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)) and not self.exists(target):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def delete_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def _publish(files: _Files, folder: str, location: str, fmt: str, progress: Progress | None) -> dict:
    """Move the files of a journaled load into their tables; those that arrived before are passed over."""
    journal = json.loads(files.read(f"{folder}/{JOURNAL}"))
    for table in journal["tables"]:
        target = table_path(location, table, fmt)
        files.make_folder(target)
        for name in files.names(f"{folder}/{table}"):
            if not files.exists(f"{target}/{name}"):  # names are unique, so it can only be this very file
                files.move(f"{folder}/{table}/{name}", f"{target}/{name}")
            if progress:
                progress(table, name)
    files.write(f"{folder}/{DONE}", "")
    return journal


def append_tables(tables: Mapping[str, DataFrame], location: str, fmt: str = "parquet", job: str = "",
                  progress: Progress | None = None) -> None:
    """Append rows to the tables of a stored database, in the given order (parents first).

    Every table is computed and stored aside before the first one changes, so rows that fail to compute
    leave the database as it was.  Columns that a stored table lacks are left out, and those that the rows
    lack are null.  Tables that the database lacks are created.  ``job`` names the load in its journal.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    files, location = _Files(spark, location), location.rstrip("/")
    folder = f"{location}/{FOLDER}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    stored = set(existing_tables(spark, location, tables, fmt))
    for name, rows in tables.items():
        if name in stored:
            schema = spark.read.format(fmt).load(table_path(location, name, fmt)).schema
            rows = align_to(rows.select(*[c for c in rows.columns if c in schema.fieldNames()]), schema)
        rows.write.format(fmt).save(f"{folder}/{name}")
    files.write(f"{folder}/{JOURNAL}", json.dumps({"job": job, "tables": list(tables)}))
    _publish(files, folder, location, fmt, progress)
    files.delete_folder(folder)


def finish_loads(spark: SparkSession, location: str, fmt: str = "parquet", progress: Progress | None = None) -> list[str]:
    """Complete the loads that stopped while their rows moved into the tables of ``location``, oldest
    first, and return the names of their jobs."""
    files, location = _Files(spark, location), location.rstrip("/")
    root, jobs = f"{location}/{FOLDER}", []
    for load in files.names(root):
        here = files.names(f"{root}/{load}")
        if JOURNAL in here and DONE not in here:
            jobs.append(_publish(files, f"{root}/{load}", location, fmt, progress)["job"])
    return jobs
