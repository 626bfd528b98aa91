"""What a merge into an empty database writes, compared with DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from issueshift.plans import catalog
from issueshift.plans import merge_statements as sql


@pytest.mark.parametrize(("job", "statement"), [
    ("merge_history_copy", sql.MERGED_HISTORY_SQL), ("merge_bug_relations", sql.MERGED_RELATIONS_SQL),
    ("merge_custom_fields", sql.MERGED_FIELD_VALUES_SQL), ("merge_tag_links", sql.MERGED_TAG_LINKS_SQL)])
def test_merged_rows_match_sql(spark, data_dir, job, statement):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for name in os.listdir(root):
        con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{root}/{name}')")
    found = con.execute(statement)
    columns = [d[0] for d in found.description]
    got = Counter(map(tuple, getattr(catalog, job)(spark, root).select(*columns).collect()))
    want = Counter(found.fetchall())
    assert got == want, ((got - want).most_common(3), (want - got).most_common(3))
