"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014). Codes are
split into m segments, each with its own hash table. Two codes less than m * (r + 1) bits apart differ by at most r in
some segment, so probing all tables up to radius r finds every such code.

Each table is partitioned into cells by key prefix, and a query is routed only to the cells within its radius. Each
iteration increases the radius by one, verifies the candidates and merges them into each query's top k. A query finishes
when the search covers its k-th distance. Skewed cells are salted on both sides to keep task sizes bounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_directory.llm.corpus import collection_literal
from payout_directory.llm.tasks import ship_library, concat_ranges
from payout_directory.operators.skew import salted_join
from payout_directory.storage import stage

CELL_ROWS = 1 << 18
CELL_QUERIES = 1 << 16
MIN_SEGMENT_BITS = 4

_CELL_KEYS = ["segment", "prefix"]
_TASK_KEYS = [*_CELL_KEYS, "shard", "block"]
_MATCH_SCHEMA = "code BINARY, neighbour_id BIGINT, distance INT"
# The most bytes that fit in a non-negative long, which is more than any prefix spans.
_PREFIX_BYTES = 7


def sign_code(vector: Column | str) -> Column:
    """Encode one bit per element, set if positive, padded to whole bytes. Return null for a null or empty vector."""
    signs = F.array_join(
        F.transform(
            vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
        ),
        "",
    )
    octets = F.regexp_extract_all(F.concat(signs, F.lit("0" * 7)), F.lit(".{8}"), 0)
    code = F.unhex(
        F.array_join(
            F.transform(octets, lambda octet: F.lpad(F.conv(octet, 2, 16), 2, "0")), ""
        )
    )
    return F.when(F.array_size(vector) > 0, code)


def nearest_codes(
    query_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    cell_rows: int = CELL_ROWS,
    cell_queries: int = CELL_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` nearest rows by Hamming distance, as ``query_id, rank, neighbour_id, distance``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Ties are broken by lowest id,
    and a query that is also in the corpus matches itself. Duplicate rows and queries are preserved. Those with a null
    id or code are dropped, and short codes are zero-padded. If the corpus has fewer than ``k`` rows, all are returned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, but is {k}")
    ship_library(corpus_df.sparkSession)
    query_df, corpus_df = (
        stage(df.selectExpr("BIGINT(id) AS id", "code").dropna())
        for df in (query_df, corpus_df)
    )
    n_rows = corpus_df.count()
    width = corpus_df.union(query_df).agg(F.max(F.length("code"))).first()[0] or 1
    query_df, corpus_df = (
        df.withColumn("code", F.expr(f"rpad(code, {width}, x'00')"))
        for df in (query_df, corpus_df)
    )
    index = _MultiIndex(8 * width, n_rows, min(k, n_rows), cell_rows, cell_queries)

    top_k_df = corpus_df.limit(0).selectExpr(
        "code", "id AS neighbour_id", "0 AS distance", "0 AS rank"
    )
    pending_df = (
        query_df.select("code").distinct().withColumn("bound", F.lit(index.bits))
    )
    for radius in count():
        if not n_rows or pending_df.isEmpty():
            break
        candidates_df = top_k_df.drop("rank").union(
            index.search(pending_df, corpus_df, radius)
        )
        rank = F.row_number().over(
            Window.partitionBy("code").orderBy("distance", "neighbour_id")
        )
        top_k_df = stage(
            candidates_df.withColumn("rank", rank).where(F.col("rank") <= index.k)
        )
        kth_df = top_k_df.where(F.col("rank") == index.k).select("code", "distance")
        bounds_df = pending_df.join(kth_df, "code", "left").selectExpr(
            "code", "coalesce(distance, bound) AS bound"
        )
        pending_df = stage(
            bounds_df.where(F.col("bound") >= len(index.segments) * (radius + 1))
        )
    neighbours_df = salted_join(query_df, top_k_df, ["code"], by=["id"])
    return neighbours_df.selectExpr(
        "id AS query_id", "rank", "neighbour_id", "distance"
    )


@dataclass(frozen=True)
class _MultiIndex:
    bits: int
    n_rows: int
    k: int
    cell_rows: int
    cell_queries: int

    @cached_property
    def segments(self) -> list[np.ndarray]:
        """The bit positions of each segment, sized for about one row per bucket."""
        width = max(self.n_rows.bit_length(), MIN_SEGMENT_BITS)
        return np.array_split(np.arange(self.bits), math.ceil(self.bits / width))

    @cached_property
    def prefix_bits(self) -> int:
        """The number of leading bits in a segment that identify its cell."""
        return min((self.n_rows // self.cell_rows).bit_length(), len(self.segments[-1]))

    def search(
        self, pending_df: DataFrame, corpus_df: DataFrame, radius: int
    ) -> DataFrame:
        """Return each query's top ``k`` matches per cell, among the rows first reached at this radius.

        A row is attributed to the first of its nearest segments. If that is segment j, its distance is at least
        m * radius + j, so a query with a lower ``bound`` skips that table.
        """
        bit_masks = [1 << bit for bit in range(self.prefix_bits)]
        flip_masks = [
            sum(flipped)
            for size in range(radius + 1)
            for flipped in combinations(bit_masks, size)
        ]
        probes_df = (
            self._in_cells(pending_df)
            .where(F.col("segment") + len(self.segments) * radius <= F.col("bound"))
            .withColumn(
                "flip", F.explode(collection_literal(flip_masks, "array<bigint>"))
            )
            .selectExpr("code", "bound", "segment", "prefix ^ flip AS prefix")
        )
        entries_df = self._in_cells(corpus_df)
        shards_df = entries_df.groupBy(*_CELL_KEYS).agg(
            F.ceil(F.count("*") / self.cell_rows).alias("shards")
        )
        blocks_df = probes_df.groupBy(*_CELL_KEYS).agg(
            F.ceil(F.count("*") / self.cell_queries).alias("blocks")
        )
        cells_df = stage(shards_df.join(blocks_df, _CELL_KEYS))

        def salt_and_replicate(
            df: DataFrame, hash_col: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            return salted_join(df, cells_df, _CELL_KEYS, [hash_col]).selectExpr(
                *df.columns,
                f"pmod(xxhash64({hash_col}), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
            )

        grouped = salt_and_replicate(probes_df, "code", "block", "shard").groupBy(
            *_TASK_KEYS
        )
        grouped = grouped.cogroup(
            salt_and_replicate(entries_df, "id", "shard", "block").groupBy(*_TASK_KEYS)
        )
        return grouped.applyInArrow(
            lambda block, shard: self._search_cell(block, shard, radius), _MATCH_SCHEMA
        )

    def _in_cells(self, df: DataFrame) -> DataFrame:
        def prefix(start: int) -> Column:
            window = f"BIGINT(conv(hex(rpad(substring(code, {start // 8 + 1}), {_PREFIX_BYTES}, x'00')), 16, 10))"
            return F.expr(
                f"({window} >> {8 * _PREFIX_BYTES - start % 8 - self.prefix_bits}) % {1 << self.prefix_bits}"
            )

        return df.select(
            "*",
            F.posexplode(F.array(*(prefix(bits[0]) for bits in self.segments))).alias(
                *_CELL_KEYS
            ),
        )

    def _search_cell(self, block: pa.Table, shard: pa.Table, radius: int) -> pa.Table:
        # Only the k lowest ids per code can be neighbours, so a heavily duplicated code costs at most k rows.
        shard = shard.sort_by("id")
        codes = pd.Series(shard["code"].to_numpy())
        shard = shard.filter((codes.groupby(codes).cumcount() < self.k).to_numpy())
        segment, prefix = ((block or shard)[name][0].as_py() for name in _CELL_KEYS)
        ids = shard["id"].to_numpy()
        keys = self._keys(shard["code"])

        n_buckets = 1 << len(self.segments[segment]) - self.prefix_bits
        order = np.argsort(keys[:, segment])
        offsets = np.searchsorted(
            keys[order, segment] % n_buckets, np.arange(n_buckets + 1)
        )
        flip_masks = [
            np.flatnonzero(np.bitwise_count(np.arange(n_buckets)) == size)
            for size in range(radius + 1)
        ]

        def probe(key: np.ndarray, bound: int) -> np.ndarray:
            query_prefix, query_bucket = divmod(int(key[segment]), n_buckets)
            buckets = (
                query_bucket ^ flip_masks[radius - (query_prefix ^ prefix).bit_count()]
            )
            indices = order[concat_ranges(offsets[buckets], offsets[buckets + 1])]
            diffs = np.bitwise_count(keys[indices] ^ key)
            distances = diffs.sum(axis=1, dtype=np.int64)
            matches = np.stack([ids[indices], distances])[
                :, (diffs.argmin(axis=1) == segment) & (distances <= bound)
            ]
            return matches[:, np.lexsort(matches)[: self.k]]

        results = [
            probe(key, bound)
            for key, bound in zip(self._keys(block["code"]), block["bound"].to_pylist())
        ]
        neighbours, distances = np.hstack([np.zeros((2, 0), np.int64), *results])
        query_codes = block["code"].take(
            np.repeat(
                np.arange(len(results)), [matches.shape[1] for matches in results]
            )
        )
        return pa.table(
            {
                "code": query_codes,
                "neighbour_id": neighbours,
                "distance": distances.astype(np.int32),
            }
        )

    def _keys(self, codes: pa.ChunkedArray) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
        ).reshape(len(codes), self.bits)
        return np.stack(
            [
                bits[:, segment[::-1]] @ (1 << np.arange(len(segment)))
                for segment in self.segments
            ],
            axis=1,
        )
