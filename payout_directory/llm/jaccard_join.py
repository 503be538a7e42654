"""N-gram Jaccard self-join that clusters near-duplicate documents and counts each document's matches.

1. Compute a shingle set digest and LSH forest paths for each text. Deduplicate identical sets by digest.
2. Assign each set that shares a trie node to a leader, the minimum set id across its shared nodes. In large leader
   groups, the sets near the centre (the core) are linked in bulk, so copies of one template take linear time.
3. Treat each leader's core and non-core members as two groups, and split each into blocks of bounded size. A tile is
   a pair of blocks and receives only texts that share a node with the other group. Each pair belongs to exactly one
   tile, so it is counted once, and a large, loosely similar group is spread across many tasks.
4. Within each tile, generate candidate pairs with the forest and verify them by exact Jaccard similarity. Tasks emit
   only link counts and a spanning star per component, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payout_directory.llm.corpus import broadcast_if_small, row_key, unique_column_name
from payout_directory.llm.crowds import core_members
from payout_directory.llm.lsh_forest import LABEL_BITS, LEVELS, LshForest, shingles
from payout_directory.llm.tasks import (
    Batches,
    map_batches,
    replace_column,
    slice_batches,
    utf8_bytes,
)
from payout_directory.operators.components import connected_components
from payout_directory.operators.joins import join_on
from payout_directory.operators.sizing import get_shuffle_partitions
from payout_directory.storage import stage

SHINGLE_WORDS = 5
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 250_000

_KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
# Two halves of one 128-bit digest. The first alone routes a set to its tiles, where a collision is harmless.
_DIGEST_COLUMNS = ["set_id", "set_check"]
_ROWS_PER_BATCH = 10_000
_BITSET_WORDS_PER_BATCH = 1 << 20


def similarity_classes(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the near-duplicate class and link count for each row of ``docs`` (``doc_id``, ``text``).

    Two rows are linked if the Jaccard similarity of their word shingles meets the forest's threshold, ignoring case
    and whitespace. ``n_links`` includes exact duplicates. ``class_id`` is the minimum id in the row's connected
    component, and ``is_first`` flags the row with that id. ``text_hash`` distinguishes rows that share an id.

    A text shorter than a shingle counts as one shingle. Null or blank texts have no links. Repeated rows count as
    duplicates of each other and get the same result. Null ids sort first. Other columns are ignored.
    """
    keyed_docs = docs.select(row_key().alias("key"), "text")
    signatures = stage(_compute_signatures(keyed_docs, forest, shingle_words))
    non_empty = signatures.where("size > 0")
    unique_sets = stage(
        non_empty.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )

    shared_nodes = _shared_nodes(non_empty, forest)
    leaders = shared_nodes.groupBy("set_id").agg(
        F.min("leader").alias("leader"), F.max("size").alias("size")
    )
    members = stage(unique_sets.join(leaders, "set_id"))
    texts = stage(
        keyed_docs.join(broadcast_if_small(members.select("key", "leader")), "key")
    )
    large_groups = stage(
        members.groupBy("leader").count().where(F.col("count") > block_texts)
    )
    core = core_members(
        join_on(texts, large_groups, ["leader"], "left_semi"),
        forest.threshold,
        shingle_words,
    )
    assignments = _assign_blocks(members, core, block_texts)

    core_links = assignments.where("in_core").selectExpr(
        "key", "lowest AS root", "group_copies - copies AS links"
    )
    tile_links = _verified(
        texts.drop("leader").join(_candidate_groups(assignments, shared_nodes), "key"),
        forest,
        shingle_words,
    )
    verified = stage(tile_links.union(core_links))
    roots = connected_components(
        verified.where("key > root").selectExpr("key AS high", "root AS low")
    ).toDF("key", "root")
    link_counts = verified.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (
        unique_sets.join(link_counts, "key", "left")
        .join(roots, "key", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(root, key) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return join_on(
        signatures.select("key", *_DIGEST_COLUMNS), classes, _DIGEST_COLUMNS, "left"
    ).selectExpr(
        "key.doc_id",
        "coalesce(root, key).doc_id AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, key) = key AS is_first",
        "key.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep a single copy of the first row in each of the ``similarity_classes``, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    by_key = similarity_classes(docs, forest, shingle_words).groupBy(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    duplicate_keys = stage(
        by_key.agg(F.max("is_first").alias("stays"), F.count("*").alias("n")).where(
            "n > 1 OR NOT stays"
        )
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    repeated_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.where("stays").select(key_col)),
        key_col,
        "left_semi",
    )
    row_num = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.to_json(F.struct("*").dropFields("text")))
    )
    return unique_docs.union(
        repeated_docs.withColumn(row_num_col, row_num)
        .where(F.col(row_num_col) == 1)
        .drop(row_num_col)
    ).drop(key_col)


def _compute_signatures(
    keyed_docs: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = [shingles(text, shingle_words) for text in utf8_bytes(texts)]
        digests = np.frombuffer(
            b"".join(
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ),
            "<i8",
        )
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * forest.trees
        paths = pa.ListArray.from_arrays(
            offsets, np.concatenate([forest.paths(hashes) for hashes in shingle_sets])
        )
        return [
            pa.array(digests[::2]),
            pa.array(digests[1::2]),
            pa.array(map(len, shingle_sets), pa.int32()),
            paths,
        ]

    return replace_column(
        keyed_docs,
        "text",
        hash_texts,
        "set_id BIGINT, set_check BIGINT, size INT, paths ARRAY<BIGINT>",
    )


def _shared_nodes(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Return each set's shared nodes at the shortest prefix, with the node's minimum ``set_id`` as ``leader``."""
    suffix_bits = LABEL_BITS * (LEVELS - forest.shortest_prefix)
    prefixes = F.transform(
        "paths", lambda path, tree: F.xxhash64(tree, F.shiftright(path, suffix_bits))
    )
    set_nodes = signatures.select("set_id", "size", F.explode(prefixes).alias("node"))
    nodes = set_nodes.groupBy("node").agg(
        F.min("set_id").alias("leader"), F.max("set_id").alias("last")
    )
    return stage(
        join_on(
            set_nodes, nodes.where("leader < last").drop("last"), ["node"]
        ).distinct()
    )


def _assign_blocks(members: DataFrame, core: DataFrame, block_texts: int) -> DataFrame:
    """Assign each member a ``group`` and ``block``, and add the group's totals and number of ``blocks``."""
    flagged = members.join(
        core.withColumn("in_core", F.lit(True)), "key", "left"
    ).fillna({"in_core": False})
    grouped = stage(flagged.withColumn("group", F.xxhash64("leader", "in_core")))
    group_stats = grouped.groupBy("group").agg(
        F.ceil(
            F.greatest(F.count("*") / block_texts, F.sum("size") / BLOCK_SHINGLES)
        ).alias("blocks"),
        F.min("key").alias("lowest"),
        F.sum("copies").alias("group_copies"),
    )
    block = F.expr("xxhash64(group, pmod(set_id, blocks))")
    return stage(join_on(grouped, group_stats, ["group"]).withColumn("block", block))


def _candidate_groups(assignments: DataFrame, shared_nodes: DataFrame) -> DataFrame:
    """Return the ``groups`` each member shares a node with, excluding a core member's own group."""
    set_nodes = stage(
        shared_nodes.select("set_id", "node").join(
            assignments.select("set_id", "group", "blocks"), "set_id"
        )
    )
    node_groups = set_nodes.groupBy("node").agg(
        F.collect_set(F.struct("group", "blocks")).alias("groups")
    )
    set_groups = (
        join_on(set_nodes, node_groups, ["node"])
        .groupBy("set_id")
        .agg(F.flatten(F.collect_list("groups")).alias("met"))
    )
    groups_expr = "filter(array_distinct(met), other -> NOT (in_core AND other.group = group)) AS groups"
    return assignments.join(set_groups, "set_id").selectExpr(
        "key", "copies", "block", groups_expr
    )


def _verified(
    travellers: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Verify candidates per tile and return each linked text's ``key``, ``links`` count and local component ``root``."""
    other_block = F.expr(
        "explode(transform(sequence(0, blocks - 1), number -> xxhash64(group, number)))"
    )
    tile_rows = (
        travellers.select("*", F.inline("groups"))
        .withColumn("other", other_block)
        .selectExpr(
            "array(least(block, other), greatest(block, other)) AS tile",
            "block",
            "key",
            "copies",
            "BINARY(text) AS text",
        )
    )
    schema = StructType.fromDDL(f"key {_KEY_TYPE}, root {_KEY_TYPE}, links BIGINT")

    def verify_partition(batches: Batches) -> Batches:
        rows = (
            row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
        )
        unique_rows = (
            next(duplicates)
            for _, duplicates in groupby(rows, itemgetter("tile", "key"))
        )
        tiles = (list(tile) for _, tile in groupby(unique_rows, itemgetter("tile")))
        link_rows = (
            row for tile in tiles for row in _tile_links(tile, forest, shingle_words)
        )
        while batch_rows := list(islice(link_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    # An explicit partition count stops AQE from coalescing by data size, which is a poor proxy for a tile's cost.
    partitioned = tile_rows.repartitionByRange(
        get_shuffle_partitions(tile_rows), "tile"
    ).sortWithinPartitions("tile", "key")
    return map_batches(partitioned, verify_partition, schema)


def _tile_links(
    rows: list[dict], forest: LshForest, shingle_words: int
) -> Iterator[dict]:
    left, right = (
        np.flatnonzero([row["block"] == block for row in rows])
        for block in rows[0]["tile"]
    )
    shingle_sets = [shingles(row["text"], shingle_words) for row in rows]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    paths = np.array([forest.paths(hashes) for hashes in shingle_sets])
    min_similarity = forest.weakest_links(sizes[left], sizes[right])
    if np.array_equal(left, right):
        min_similarity[left[:, None] >= right] = np.nan
    left_idx, right_idx = np.nonzero(
        forest.candidates(paths[left], paths[right], min_similarity)
    )
    first, second = left[left_idx], right[right_idx]

    overlap = _intersection_sizes(shingle_sets, first, second)
    is_linked = overlap / (sizes[first] + sizes[second] - overlap) >= forest.threshold
    src = np.r_[first[is_linked], second[is_linked]]
    dst = np.r_[second[is_linked], first[is_linked]]
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, src, np.array([row["copies"] for row in rows])[dst])
    roots = np.arange(len(rows))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    for i in np.flatnonzero(link_counts):
        yield {
            "key": rows[i]["key"],
            "root": rows[roots[i]]["key"],
            "links": link_counts[i],
        }


def _intersection_sizes(
    shingle_sets: list[np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size using bitsets over the shingles that occur more than once."""
    _, shingle_idx, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_idx] > 1
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )[is_shared]
    bits = (np.cumsum(counts > 1) - 1)[shingle_idx[is_shared]]
    bitsets = np.zeros((len(shingle_sets), bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (set_idx, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    overlaps = np.zeros(len(first), np.int64)
    batch_size = max(_BITSET_WORDS_PER_BATCH // bitsets.shape[1], 1)
    for start in range(0, len(first), batch_size):
        pairs = slice(start, start + batch_size)
        overlaps[pairs] = np.bitwise_count(
            bitsets[first[pairs]] & bitsets[second[pairs]]
        ).sum(axis=1)
    return overlaps
