"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles.  Minwise tokens (for each of many hash functions the
smallest hash in the set) stand for it: two sets agree on about as many of them as they have in
common.  Trees over the documents branch by a chosen minwise token: documents with the same one
go to the same node.  Nodes that are still large branch again by two other tokens, chosen by the
node's path: a pair at similarity 0.8 then has 1.6 common branches on average, so it seldom dies
out on the way.  Small nodes are compared exhaustively, and so are large ones whose branches would
hold as many pairs as they do, as in a group of texts from one template.  Several independent
trees make up for pairs that one of them parts.

Comparing tokens only gathers candidates into clusters.  Each cluster then meets once with its
full shingle sets, and links are confirmed on these.

Only components are wanted, so a large group is first compared with a few of its members.  Where
these reach all others, as among copies of one text, the work grows with the group, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .joins import lookup
from .words import Words, distinct, mix, words

#: Minwise tokens per document.
TOKENS = 64
#: Two sets with similarity s agree on a token with probability s.  Candidates may agree on this
#: much less than the threshold, four standard deviations of the share.
SLACK = 0.2
#: Independent trees.  At least 99.9 % of pairs at similarity 0.8 shall meet in one, however large
#: the nodes; in small ones all trees part a pair with probability 0.2 ** 12.
TREES = 12
#: Nodes of up to this many documents are compared exhaustively, within about a second.
NODE_DOCUMENTS = 4096
#: Shingles that one comparison on full sets holds.
NODE_SHINGLES = 1 << 22
#: About this many members of a large group meet all others first.
LEADERS = 16

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(run: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, codes): the distinct shingles of text i are codes[bounds[i]:bounds[i + 1]].

    A text with fewer words than ``size`` has its whole sequence as its only shingle.
    """
    first, codes = run.windows(size)
    at = np.searchsorted(first, run.bounds)
    counts = np.diff(run.bounds)
    sets = []
    for i, n in enumerate(counts.tolist()):
        if n >= size:
            sets.append(distinct(codes[at[i]:at[i + 1]]))
        elif n:
            code = np.uint64(n)
            for word in run.code[run.bounds[i]:run.bounds[i + 1]]:
                code = mix(np.array([code]) + word)[0]
            sets.append(np.array([code], dtype=np.uint64))
        else:
            sets.append(codes[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return bounds, np.concatenate(sets) if sets else codes[:0]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _summaries(size: int):
    """Per document: number of shingles, a code of the whole set, and its minwise tokens."""
    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in words(batch["_text"], lower=True):
                bounds, codes = shingles(run, size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                tokens, whole = np.zeros((len(full), TOKENS), dtype=np.uint32), np.zeros(len(count), dtype=np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    whole[full] = np.add.reduceat(mix(codes), starts)
                    for j, factor in enumerate(_FACTORS):
                        tokens[:, j] = np.minimum.reduceat((codes * factor) >> np.uint64(32), starts)
                ends = np.concatenate([[0], np.cumsum((count > 0) * TOKENS)])
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].slice(run.first_text, run.n_texts), pa.array(count),
                     pa.array(whole.view(np.int64)), _lists(tokens.reshape(-1).view(np.int32), ends)],
                    ["_id", "n_shingles", "_set", "_tokens"])
    return run_batches


def _full_sets(size: int):
    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in words(batch["_text"], lower=True):
                bounds, codes = shingles(run, size)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"].slice(run.first_text, run.n_texts),
                     batch["_cluster"].slice(run.first_text, run.n_texts), _lists(codes.view(np.int64), bounds)],
                    ["_id", "_cluster", "_items"])
    return run_batches


def _links(ids: np.ndarray, similar) -> tuple[np.ndarray, np.ndarray]:
    """Link each member of a group to the smallest id that it reaches by ``similar(i, others)``.

    Members that are reached already aren't compared with each other, and only the links of this
    forest are returned, never all pairs of a group.
    """
    order = np.argsort(ids, kind="stable")
    root, left = np.arange(len(ids)), order
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            near = similar(waiting.pop(), left)
            reached = left[near]
            root[reached] = start
            waiting.extend(reached.tolist())
            left = left[~near]
    member = np.flatnonzero(root != np.arange(len(ids)))
    return ids[member], ids[root[member]]


def _gather(batches: Iterator[pa.RecordBatch], values: str) -> tuple[np.ndarray, pa.ListArray]:
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    lists = table[values].combine_chunks() if isinstance(table[values], pa.ChunkedArray) else table[values]
    return table["_id"].to_numpy(), lists


def _linked(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _compare_tokens(least: float):
    def run_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lists = _gather(batches, "_tokens")
        tokens = lists.flatten().to_numpy().reshape(len(ids), TOKENS)
        yield _linked(*_links(ids, lambda i, others: (tokens[others] == tokens[i]).sum(axis=1) >= least * TOKENS))
    return run_group


def _compare_sets(percent: int):
    def run_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lists = _gather(batches, "_items")
        items = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        size, own = np.diff(bounds), np.zeros(len(items) + 1, dtype=bool)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            near = np.zeros(len(others), dtype=bool)
            fits = np.flatnonzero(100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i]))
            if len(fits):
                mine = items[bounds[i]:bounds[i + 1]]
                own[mine] = True
                n = size[others[fits]]
                starts = np.cumsum(n) - n
                at = np.repeat(bounds[others[fits]] - starts, n) + np.arange(n.sum())
                common = np.add.reduceat(own[items[at]].astype(np.int64), starts)
                own[mine] = False
                near[fits] = 100 * common >= percent * (n + size[i] - common)
            return near

        yield _linked(*_links(ids, similar))
    return run_group


def _group_links(rows: DataFrame, group: str, values: str, compare) -> DataFrame:
    """Links ``(a, b)`` that join all members of a group which ``compare`` finds similar, directly or
    over others.

    ``rows`` holds ``group``, ``_id``, ``values``, ``_n`` (members of the group) and ``_blocks`` (into
    how many blocks it must be cut to be compared).  In a group of several blocks, each block first
    meets the group's leaders.  Members outside the component that is then the largest still meet all
    blocks, so every two members that aren't joined yet are compared.
    """
    def compared(parts: DataFrame) -> DataFrame:
        return parts.select(group, "_part", "_id", values).groupBy(group, "_part").applyInArrow(compare, "a long, b long")

    def block(seed: int, blocks: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "_id"), F.col(blocks)).cast("int")

    links = compared(rows.filter("_blocks <= 1").withColumn("_part", F.lit(0)))
    large = rows.filter("_blocks > 1")
    if large.isEmpty():
        return links
    every = F.sequence(F.lit(0), F.col("_blocks") - 1)
    leads = F.pmod(F.xxhash64(F.lit(0), "_id"), F.col("_n")) < LEADERS
    first = materialize(compared(large.withColumn("_part", F.explode(F.when(leads, every).otherwise(F.array(block(1, "_blocks")))))))

    members = materialize(large.select(group, "_id", "_blocks").distinct()
                          .join(connected_components(first).toDF("_id", "_joined"), "_id", "left")
                          .withColumn("_joined", F.coalesce("_joined", "_id")))
    outside = (members.groupBy(group, "_blocks", "_joined").agg(F.count("*").alias("_in"))
               .groupBy(group, "_blocks").agg(F.max_by("_joined", F.struct("_in", "_joined")).alias("_main"),
                                              (1 - F.max("_in") / F.sum("_in")).alias("_share"))
               .filter("_share > 0")
               .select(group, "_main", F.ceil(F.col("_share") * F.col("_blocks")).cast("int").alias("_outer")))
    meets = F.transform(F.sequence(F.lit(0), F.col("_outer") - 1), lambda outer: block(1, "_blocks") * F.col("_outer") + outer)
    comes = F.transform(every, lambda own: own * F.col("_outer") + block(2, "_outer"))
    parts = members.join(outside, group).select(group, "_id", F.explode(
        F.when(F.col("_joined") == F.col("_main"), meets).otherwise(F.array_union(meets, comes))).alias("_part"))
    return links.union(first).union(compared(large.join(parts, [group, "_id"])))


def _nodes(sets: DataFrame, trees: int, node_documents: int, depth: int) -> DataFrame:
    """(``_node``, ``_id``, ``_n``): documents of every node that is compared, and their number."""
    token = lambda i: F.get("_tokens", i)
    live = sets.select("_id", "_tokens", F.explode(F.transform(
        F.array(*[F.lit(i) for i in range(trees)]), lambda i: F.xxhash64(i, token(i)))).alias("_node"))
    done = None
    for level in range(1, depth + 1):
        # Trees often gather the same documents; one node stands for all with equal members.  Two
        # independent codes of the members, of 104 bits together, tell nodes apart.
        sizes = (live.groupBy("_node").agg(F.count("*").alias("_n"), F.sum(F.xxhash64("_id") % (1 << 40)).alias("_sum"),
                                           F.bit_xor(F.xxhash64(F.lit(1), "_id")).alias("_xor"))
                 .filter("_n > 1").groupBy("_n", "_sum", "_xor").agg(F.min("_node").alias("_node")))
        members = materialize(live.drop("_tokens").join(sizes.drop("_sum", "_xor"), "_node"))
        small = members.filter(F.col("_n") <= (node_documents if level < depth else 1 << 62))
        done = small if done is None else done.union(small)
        large = members.filter(F.col("_n") > node_documents)
        if level == depth or large.isEmpty():
            return done
        first = F.pmod(F.xxhash64("_node", F.lit(level)), F.lit(TOKENS)).cast("int")
        other = F.pmod(first + 1 + F.pmod(F.xxhash64("_node", F.lit(-level)), F.lit(TOKENS - 1)), F.lit(TOKENS)).cast("int")
        branches = large.join(sets.select("_id", "_tokens"), "_id").select(
            "_id", "_tokens", F.col("_node").alias("_from"), "_n",
            F.explode(F.array(*[F.xxhash64("_node", at, token(at)) for at in (first, other)])).alias("_node"))
        # Branches are worth it where they hold fewer pairs than the node.
        square = lambda n: F.col(n).cast("double") * F.col(n)
        whole = materialize(branches.groupBy("_from", "_n", "_node").agg(F.count("*").alias("_in"))
                            .groupBy("_from", "_n").agg(F.sum(square("_in")).alias("_pairs"))
                            .filter(F.col("_pairs") >= square("_n")).select("_from"))
        done = done.union(large.join(whole, F.col("_node") == F.col("_from"), "left_semi"))
        live = branches.join(whole, "_from", "left_anti").select("_id", "_tokens", "_node")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", trees: int = TREES, node_documents: int = NODE_DOCUMENTS,
                    node_shingles: int = NODE_SHINGLES, depth: int = 12) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` or more.

    One row per document: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included).  A-Z are folded into a-z.  Null and empty texts, and texts of
    white space only, have no shingles and no links.  Equal sets are linked without a comparison,
    so a group of copies costs as much as one text, however large.  ``id_col`` is a number; rows
    that repeat an id count as one document with the texts of all, and rows without one are linked
    with nothing and have a null component.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    all_sets = materialize(texts.mapInArrow(_summaries(shingle_words),
                                            "_id long, n_shingles long, _set long, _tokens array<int>"))
    filled = all_sets.filter("n_shingles > 0 and _id is not null")
    sets = materialize(filled.groupBy("_set", "n_shingles").agg(F.min(F.struct("_id", "_tokens")).alias("_first"))
                       .select("_set", "n_shingles", "_first._id", "_first._tokens"))

    nodes = (_nodes(sets, trees, node_documents, depth).withColumn("_blocks", F.ceil(F.col("_n") / node_documents).cast("int"))
             .join(sets.select("_id", "_tokens"), "_id"))
    candidates = _group_links(nodes, "_node", "_tokens", _compare_tokens(percent / 100 - SLACK))
    clusters = connected_components(candidates)
    clusters = materialize(clusters.union(clusters.select("component", "component").distinct())
                           .toDF("_id", "_cluster"))

    items = materialize(lookup(texts, clusters, "_id", "inner")
                        .mapInArrow(_full_sets(shingle_words), "_id long, _cluster long, _items array<long>"))
    sizes = items.groupBy("_cluster").agg(
        F.count("*").alias("_n"), F.ceil(F.sum(F.size("_items")) / node_shingles).cast("int").alias("_blocks"))
    links = _group_links(items.join(sizes, "_cluster"), "_cluster", "_items", _compare_sets(percent))
    found = connected_components(links).toDF("_id", "_component")

    # Every document finds the first with its set, and that one's component.
    firsts = (sets.join(found, "_id", "left")
              .select("_set", "n_shingles", F.coalesce("_component", "_id").alias("_component")))
    linked = (filled.select("_id", "_set", "n_shingles").join(firsts, ["_set", "n_shingles"])
              .select("_id", "n_shingles", "_component"))
    alone = all_sets.filter("n_shingles = 0 or _id is null").select("_id", "n_shingles", F.col("_id").alias("_component"))
    return linked.union(alone).toDF(id_col, "n_shingles", "component_id")
