"""Comparing whole tables and rows that share a key."""

from issueshift.sources.tables import distinct_rows, drop_repeats, same_rows

from .conftest import rows

SCHEMA = "id long, name string"
ROWS = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, None)]


def test_tables_are_the_same_if_each_row_comes_as_often(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert same_rows(table, spark.createDataFrame(ROWS[::-1], SCHEMA))
    assert not same_rows(table, spark.createDataFrame(ROWS[1:], SCHEMA))
    assert not same_rows(table, spark.createDataFrame([*ROWS[1:], (2, "b")], SCHEMA))


def test_only_whole_repeats_are_dropped(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert rows(drop_repeats(table)) == rows(table.distinct())
    assert distinct_rows(table) == 5
