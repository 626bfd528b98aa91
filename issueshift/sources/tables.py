"""Reading tracker databases with declared schemas, and key-rule quarantine.

A database is a location holding one table per name (``<location>/<name>.parquet``
by default).  Reads are lazy: Catalyst prunes columns and pushes filters into the
scan of whatever each job finally uses.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import BUG_LOAD_ORDER, BUG_TABLES, TICKET_TABLES
from ..session import materialize


class SchemaError(ValueError):
    """A table lacks a required column or has it with another type."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def check_schema(df: DataFrame, schema: StructType, name: str,
                 required: Iterable[str] | None = None) -> None:
    """Fail when a required column is missing or has a different type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = list(required) if required is not None else schema.fieldNames()
    for field in schema.fields:
        if field.name not in cols:
            continue
        if field.name not in have:
            raise SchemaError(f"table {name!r} lacks required column {field.name!r}")
        if have[field.name] != field.dataType:
            raise SchemaError(
                f"table {name!r} column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_table(spark: SparkSession, location: str, name: str, schema: StructType | None = None,
               fmt: str = "parquet", keep_extra: bool = False,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read one table and check it against its declared schema.

    Declared columns that are not required but absent are added as NULLs; other
    columns are dropped unless ``keep_extra`` (the merge job passes them through).
    """
    schema = schema or BUG_TABLES.get(name) or TICKET_TABLES[name]
    df = spark.read.format(fmt).load(table_path(location, name, fmt))
    check_schema(df, schema, name, required)
    have = set(df.columns)
    cols = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols)


def read_bug_tables(spark: SparkSession, location: str, names: Iterable[str] | None = None,
                    fmt: str = "parquet", keep_extra: bool = False) -> dict[str, DataFrame]:
    """The named bug-schema tables (all ten core tables by default)."""
    return {n: read_table(spark, location, n, BUG_TABLES[n], fmt, keep_extra)
            for n in (names or BUG_LOAD_ORDER)}


def existing_tables(spark: SparkSession, location: str, names: Iterable[str], fmt: str = "parquet") -> list[str]:
    """Those of the named tables that the location holds."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = {n: jvm.org.apache.hadoop.fs.Path(table_path(location, n, fmt)) for n in names}
    return [n for n, path in paths.items() if path.getFileSystem(conf).exists(path)]


def split_links(links: DataFrame) -> dict[str, DataFrame]:
    """The small tables that hang on bugs, tags and fields, from a table that stores the rows of
    all of them under ``table_name``."""
    columns = {
        "custom_field_project": ["field_id", "project_id", "sequence"],
        "custom_field_string": ["field_id", "bug_id", "value"],
        "bug_tag": ["bug_id", "tag_id", "user_id", F.col("time").alias("date_attached")],
        "bug_monitor": ["user_id", "bug_id"],
        "bug_relationship": ["id", F.col("bug_id").alias("source_bug_id"), "destination_bug_id", "type"],
        "bug_revision": ["id", "bug_id", "bugnote_id", "type", "value", F.col("time").alias("timestamp")],
    }
    return {name: links.filter(F.col("table_name") == name).select(*cols) for name, cols in columns.items()}


def read_ticket_tables(spark: SparkSession, location: str,
                       names: Iterable[str] = ("ticket", "ticket_change"),
                       fmt: str = "parquet") -> dict[str, DataFrame]:
    """``ticket`` (17 columns) and ``ticket_change`` (6 columns)."""
    return {n: read_table(spark, location, n, TICKET_TABLES[n], fmt) for n in names}


def _row_hash(df: DataFrame, cols: list[str]) -> list:
    """Two independent hashes of whole rows; NULL flags keep (NULL, 'a') apart from ('a', NULL)."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.isnull(F.col(c))]
    return [F.xxhash64(*parts), F.hash(*parts)]


def distinct_rows(df: DataFrame) -> int:
    """Number of different rows, compared by two hashes, so that only those are shuffled."""
    return df.select(*[h.alias(n) for h, n in zip(_row_hash(df, df.columns), ("_h1", "_h2"))]).distinct().count()


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, each as often, in any order.  Rows are compared by two
    hashes, so only those are shuffled, once for both tables."""
    if a.columns != b.columns:
        return False
    counted = [df.select(*[h.alias(n) for h, n in zip(_row_hash(df, df.columns), ("_h1", "_h2"))], F.lit(n).alias("_n"))
               for df, n in ((a, 1), (b, -1))]
    return counted[0].unionByName(counted[1]).groupBy("_h1", "_h2").agg(F.sum("_n").alias("_n")).filter("_n != 0").isEmpty()


def key_issues(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Keys that are NULL or stand on several rows: ``table``, ``id``, ``variants`` (different rows
    with the key) and ``rows``.  Whole rows are compared by two hashes, so only those are shuffled."""
    h1, h2 = _row_hash(df, df.columns)
    return (df.groupBy(F.col(key).cast("long").alias("id"), h1.alias("_h1"), h2.alias("_h2"))
            .agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("variants"), F.sum("_copies").alias("rows"))
            .filter(F.col("id").isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table"), "id", "variants", "rows"))


def suspect_keys(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """``table, id``: keys that are NULL or stand on several rows, equal or not."""
    return (df.groupBy(F.col(key).cast("long").alias("id")).agg(F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("id").isNull() | (F.col("_rows") > 1)).select(F.lit(table).alias("table"), "id"))


def drop_repeats(df: DataFrame, key: str = "id") -> DataFrame:
    """One copy of each row, where equal rows share ``key``: only rows whose key repeats are compared."""
    suspects = materialize(suspect_keys(df, "").select(F.col("id").alias(key)))
    if suspects.isEmpty():
        return df
    once = df.filter(F.col(key).isNotNull()).join(suspects, key, "left_anti")
    several = df.join(suspects, key, "left_semi").unionByName(df.filter(F.col(key).isNull()))
    return once.select(*df.columns).unionByName(several.select(*df.columns).dropDuplicates())


def issue_findings(issues: DataFrame) -> DataFrame:
    """``(table, id, rule, n)``: ``null_key`` (n rows without a key), ``repeated_row`` (n extra exact
    copies) and ``conflicting_key`` (n rows that share a key but differ)."""
    null, rows, variants = F.col("id").isNull(), F.col("rows"), F.col("variants")
    rules = [(null, "null_key", rows), (~null & (rows > variants), "repeated_row", rows - variants),
             (~null & (variants > 1), "conflicting_key", rows)]
    found = F.array_compact(F.array(*[
        F.when(applies, F.struct(F.lit(rule).alias("rule"), n.cast("long").alias("n"))) for applies, rule, n in rules]))
    return issues.select("table", "id", F.inline(found))


def clean_rows(df: DataFrame, issues: DataFrame, key: str = "id") -> DataFrame:
    """One copy of each repeated row, nothing of a NULL or conflicting key, and all other rows."""
    keys = issues.select(F.col("id").alias(key), "variants")
    sound = df.filter(F.col(key).isNotNull()).join(keys.select(key), key, "left_anti")
    repeated = df.join(keys.filter("variants = 1").select(key), key, "left_semi").dropDuplicates([key])
    return sound.select(*df.columns).unionByName(repeated.select(*df.columns))


def load_bug_database(spark: SparkSession, location: str, fmt: str = "parquet",
                      names: Iterable[str] | None = None,
                      keep_extra: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the bug-schema tables, check schemas, and quarantine rows that break key rules.

    Returns the clean tables and one findings frame ``(table, id, rule, n)``.  The offending keys
    are found once, by the key column alone, and stored; only their rows are compared; tables without such keys, or without an ``id``, are returned as read.
    """
    tables = read_bug_tables(spark, location, names, fmt, keep_extra)
    keyed = [name for name, df in tables.items() if "id" in df.columns]
    suspects = materialize(reduce(DataFrame.unionByName, [suspect_keys(tables[name], name) for name in keyed]))
    broken = {r["table"] for r in suspects.select("table").distinct().collect()}  # names of tables, at most

    def suspected(name: str) -> DataFrame:
        ids = suspects.filter((F.col("table") == name) & F.col("id").isNotNull()).select("id")
        return tables[name].join(ids, "id", "left_semi").unionByName(tables[name].filter("id is null"))

    issues = suspects.select("table", "id", F.lit(0).cast("long").alias("variants"), F.lit(0).cast("long").alias("rows")).limit(0)
    if broken:
        issues = materialize(reduce(DataFrame.unionByName, [key_issues(suspected(name), name) for name in keyed if name in broken]))
    clean = {name: clean_rows(df, issues.filter(F.col("table") == name)) if name in broken else df
             for name, df in tables.items()}
    return clean, issue_findings(issues)


def load_ticket_database(spark: SparkSession, location: str,
                         fmt: str = "parquet") -> tuple[dict[str, DataFrame], DataFrame]:
    """Read ``ticket`` and ``ticket_change`` and quarantine rows that break their key rules.

    Findings are ``(table, ticket, time, field, rule, n)``: for tickets ``null_key`` and
    ``conflicting_key`` on id; for changes ``null_key`` when ticket, time or field is NULL,
    ``conflicting_key`` when rows share (ticket, time, field) but differ, and ``orphan``
    when the ticket does not exist.
    """
    tables = read_ticket_tables(spark, location, fmt=fmt)
    ticket, change = tables["ticket"], tables["ticket_change"]

    issues = materialize(key_issues(ticket, "ticket"))
    t_clean = clean_rows(ticket, issues)
    t_found = (issue_findings(issues).filter(F.col("rule") != "repeated_row")
               .select("table", F.col("id").alias("ticket"), F.lit(None).cast("long").alias("time"),
                       F.lit(None).cast("string").alias("field"), "rule", "n"))

    keys = ["ticket", "time", "field"]
    h1, h2 = _row_hash(change, change.columns)
    per_row = change.groupBy(*keys, h1.alias("_h1"), h2.alias("_h2")).agg(
        F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"),
                                         F.sum("_copies").cast("long").alias("_rows"))
    has_null = F.col("ticket").isNull() | F.col("time").isNull() | F.col("field").isNull()
    c_null = per_key.filter(has_null).select(*keys, F.lit("null_key").alias("rule"),
                                             F.col("_rows").alias("n"))
    c_conf = per_key.filter(~has_null & (F.col("_variants") > 1)).select(
        *keys, F.lit("conflicting_key").alias("rule"), F.col("_rows").alias("n"))
    c_orphan = (per_key.filter(F.col("ticket").isNotNull())
                .join(ticket.select(F.col("id").alias("ticket")).filter(F.col("ticket").isNotNull())
                      .distinct(), "ticket", "left_anti")
                .select(*keys, F.lit("orphan").alias("rule"), F.col("_rows").alias("n")))
    c_found = c_null.unionByName(c_conf).unionByName(c_orphan).select(
        F.lit("ticket_change").alias("table"), *keys, "rule", "n")

    bad = per_key.filter(has_null | (F.col("_variants") > 1)).select(*keys)
    c_clean = (change.filter(~has_null).join(bad, keys, "left_anti")
               .join(t_clean.select(F.col("id").alias("ticket")), "ticket", "left_semi")
               .dropDuplicates(keys))
    return {"ticket": t_clean, "ticket_change": c_clean}, t_found.unionByName(c_found)
