"""Physical plans of every report: no pairing of all rows, no per-row Python, no window
without a partition key, and Python only where blobs are written."""

import inspect
import os
import re

import pytest

from issueshift.operators import history as hist
from issueshift.operators import identity as ident
from issueshift.plans import catalog

from .helpers import table

REPORTS = sorted(
    name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])

FORBIDDEN = {
    "Cartesian product": r"CartesianProduct",
    "nested-loop join": r"BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "window without partition key": r"Window \[[^\]]*\], \[\]",
}
ARROW_PYTHON = r"ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas"
WRITES_BLOBS = {"sink_attachment_files"}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, data_dir, name):
    df = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for what, pattern in FORBIDDEN.items():
        assert not re.search(pattern, plan), f"{name}: {what}"
    if name not in WRITES_BLOBS:
        assert not re.search(ARROW_PYTHON, plan), f"{name}: Python evaluation"


def test_decoding_of_changes_stays_short_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which is several times slower."""
    history = table(spark, "bug_history", [dict(id=1, bug_id=1, field_name="status", old_value="10", new_value="90")])
    changes, rejected = hist.field_changes(history, table(spark, "account", [dict(id=1, username="ann")]))
    for rows in (changes, rejected):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            rows.select("*").explain("codegen")
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8_000


def test_resolved_accounts_do_not_read_the_tables_that_name_them_again(spark, tmp_path):
    names = spark.createDataFrame([("ann", 1), ("bob", 2)], "name string, old_id long")
    names.write.parquet(f"{tmp_path}/names")
    names, users = spark.read.parquet(f"{tmp_path}/names"), table(spark, "account", [dict(id=1, username="ann", email="a@x")])
    by_identity, clashes = ident.resolve_users_by_identity(names.select("old_id"), users, users)
    for accounts in (ident.resolve_users_by_name(names.select("name"), users), by_identity, clashes):
        assert not [f for f in accounts.inputFiles() if f"{tmp_path}/names" in f]
