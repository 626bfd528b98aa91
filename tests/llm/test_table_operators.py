"""Search, sharding and mixing against plain versions, on small made-up tables."""

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from issueshift.llm import mixing, neighbours, samples, sharding
from issueshift.llm.components import connected_components
from issueshift.llm.hilbert import curve_position, curve_positions


def test_curve_steps_to_neighbouring_cells(spark):
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = curve_positions(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
    rows = spark.createDataFrame([tuple(map(int, c)) for c in cells], "a int, b int, c int")
    assert [r[0] for r in rows.select(curve_position([F.col(c) for c in "abc"], 3)).collect()] == places.tolist()


def test_shards_are_even_and_narrow(spark):
    rng = np.random.default_rng(0)
    rows = [(i, "hot" if i % 3 else f"s{i % 20}", int(rng.integers(1000)), None) for i in range(2003)]
    rows += [(7, "hot", 1, None), (9000, None, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, n_chars int, shard string")
    out = sharding.shard_by_curve(table, ["source", "n_chars"], 10).collect()
    slots = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 10, len(rows) // 10 + 1}
    length = {r[0]: r[2] for r in rows}
    spans = [np.ptp([length[r["doc_id"]] or 0 for r in out if r["shard"] == s]) for s in range(10)]
    assert np.mean(spans) < 700
    assert sharding.shard_by_curve(table.limit(0), ["source", "n_chars"], 10).count() == 0


def test_shards_tell_long_strings_apart(spark):
    """Addresses that differ at their ends only; one of them holds a third of all rows."""
    rows = [(i, f"https://example.org/archive/é{i % 90 if i % 3 else 7:02d}") for i in range(9000)]
    table = spark.createDataFrame(rows, "doc_id long, url string").withColumn("fixed", F.lit(1))
    shard = {r["doc_id"]: r["shard"] for r in sharding.shard_by_curve(table, ["url", "fixed"], 10).collect()}
    held = {}
    for i, url in rows:
        held.setdefault(url, set()).add(shard[i])
    frequent = held.pop(rows[0][1])
    assert len(frequent) <= 5
    assert sum(len(shards) <= 2 for shards in held.values()) >= len(held) - 3  # the others share its range
    cuts = sharding._string_cuts(table, "url", 2)
    assert cuts == sorted(cuts) and 2 <= len(cuts) <= 3


def test_samples_are_the_smallest_hashes(spark):
    rows = spark.range(50_000).union(spark.range(3)).repartition(20)
    for limit in (0, 100, 60_000):
        best = rows.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(limit).collect()
        assert samples.smallest_hashes(rows, limit, "id", 5).collect() == best
    assert samples.smallest_hashes(rows.limit(0), 10, "id").count() == 0


def test_mixing_keeps_all_documents_and_levels_sources(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    uses = mixing.mix_sources(table, F.lit(10), max_repeats=3.0, block_size=5000).collect()
    per_source = Counter(r["source"] for r in uses)
    assert {r["doc_id"] for r in uses} == set(range(4000))
    assert per_source["big"] == 3600 and 590 <= per_source["small"] <= 610 and 590 <= per_source[None] <= 610
    shares = [np.mean([r["source"] == "big" for r in uses if r["block"] == b]) for b in {r["block"] for r in uses}]
    assert max(shares) - min(shares) < 0.1
    assert mixing.mix_sources(table.limit(0), F.lit(1)).count() == 0
    half = mixing.mix_sources(table, F.lit(10), max_repeats=3.0, budget=20_000)
    assert abs(half.agg(F.sum("size")).first()[0] - 20_000) <= 40


def test_nearest_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.3 * rng.standard_normal(16)).tolist() for i in range(3000)]
    vectors[40] = vectors[20]  # a tie
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("_id") % 20 == 0, k=5).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    matrix, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, 3000, 20))
    for q, best in found.items():
        assert [r for r, _, _ in sorted(best)] == [1, 2, 3, 4, 5] and sorted(best) == sorted(best, key=lambda x: x[1:])
        scores = matrix @ matrix[q]
        scores[q] = -np.inf
        hits += len({v for _, _, v in best} & set(np.lexsort((np.arange(3000), -scores))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_copies_of_a_vector_are_found_by_id(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1000, 16))
    matrix[300:900:3] = 3 * matrix[0]  # 200 copies, nearest to 0 and to each other
    matrix[301:900:3] = 2 * matrix[1] * (1 + 1e-10 * rng.permutation(200)[:, None])  # apart in double precision only
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("_id").isin(0, 1, 303, 897), k=20).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    for q in (0, 1, 303, 897):
        scores = np.array([np.einsum("d,d->", v, matrix[q]) for v in matrix])
        scores[q] = -np.inf
        assert [found[q][i] for i in range(1, 21)] == np.lexsort((np.arange(1000), -scores))[:20].tolist()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}
