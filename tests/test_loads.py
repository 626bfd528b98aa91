"""Appending loads that stop on the way and are taken up again, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from issueshift.plans import importer
from issueshift.schemas import BUG_TABLES, TICKET_TABLES
from issueshift.sources.loads import append_tables, finish_loads

from .test_stored_jobs import SOURCE, read, store


class Stopped(Exception):
    pass


def stop_after(n):
    """A progress function that stops a load when ``n`` files have arrived."""
    arrived = []

    def progress(table, file):
        arrived.append((table, file))
        if len(arrived) == n:
            raise Stopped
    return progress


def tables(spark):
    return {"a": spark.range(100).repartition(4), "b": spark.range(7).selectExpr("id", "id * 2 AS extra"), "c": spark.range(3)}


@pytest.mark.parametrize("stop", [1, 3, 4, 5])
def test_stopped_load_is_completed_once(spark, tmp_path, stop):
    location = f"file://{tmp_path}/database"
    spark.range(1000, 1010).write.parquet(f"{location}/a.parquet")
    spark.createDataFrame([(5, "x")], "id long, kept string").write.parquet(f"{location}/b.parquet")
    with pytest.raises(Stopped):
        append_tables(tables(spark), location, job="first", progress=stop_after(stop))
    assert finish_loads(spark, location) == ["first"]
    assert finish_loads(spark, location) == []
    assert sorted(r["id"] for r in read(spark, location, "a")) == [*range(100), *range(1000, 1010)]
    assert sorted((r["id"], r["kept"] or "") for r in read(spark, location, "b")) == sorted([(5, "x"), *((i, "") for i in range(7))])
    assert len(read(spark, location, "c")) == 3


def test_rows_that_fail_to_compute_change_nothing(spark, tmp_path):
    location = f"file://{tmp_path}/database"
    spark.range(3).write.parquet(f"{location}/a.parquet")
    broken = spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        append_tables({"a": spark.range(5), "b": broken}, location)
    assert len(read(spark, location, "a")) == 3 and not (tmp_path / "database" / "b.parquet").exists()
    assert finish_loads(spark, location) == []


def test_stopped_import_equals_a_whole_one(spark, tmp_path):
    source, options = f"file://{tmp_path}/source", importer.ImportOptions("A")
    ticket = dict(id=9, type="defect", time=5_000_000, changetime=5_000_000, component="New", severity="major", priority="high",
                  owner="u2", reporter="new", status="new", summary="s", description="d", keywords="urgent slow")
    change = dict(ticket=9, time=6_000_000, author="u1", field="comment", oldvalue="1", newvalue="hello")
    store(spark, source, {"ticket": [ticket], "ticket_change": [change]}, TICKET_TABLES)
    found = []
    for stop in (None, 4):
        target = f"file://{tmp_path}/target-{stop}"
        store(spark, target, SOURCE, BUG_TABLES)
        if stop:
            with pytest.raises(Stopped):
                importer.run_import(spark, source, target, options, progress=stop_after(stop))
        assert (importer.run_import(spark, source, target, options) is None) == bool(stop)
        drawn = ("password", "cookie_string")  # anew by each run
        found.append({t: sorted(str({k: v for k, v in r.items() if k not in drawn}) for r in read(spark, target, t)) for t in SOURCE})
    assert found[0] == found[1]
    assert len(found[0]["bug"]) == len(SOURCE["bug"]) + 1
