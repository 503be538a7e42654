"""An exact self-join on the Jaccard similarity of token sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.text import jaccard
from payout_directory.operators.pairs import pairs_across
from payout_directory.operators.sizing import get_shuffle_partitions
from payout_directory.operators.skew import salted_join
from payout_directory.storage import stage

_TOKENS_PER_CLASS = 8


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(first, second, similarity)`` for all pairs in the same scope with similarity at least ``threshold``.

    ``sets`` has a unique ``id``, a ``scope`` and a non-empty array of distinct ``tokens``. Sets are compared
    only if they share a signature and have similar bitmap sketches. Neither filter produces false negatives.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(f"threshold must be above 0.5 and at most 1, not {threshold}")
    # Relax the threshold slightly so that floating-point error can add a candidate but never drop one.
    min_sim = threshold - 1e-9
    signatures = stage(
        _prefix_signatures(_with_sketch(_sort_tokens_by_frequency(sets)), min_sim)
    )
    candidates = stage(_candidate_pairs(signatures, min_sim))
    candidate_sets = stage(
        sets.join(
            candidates.selectExpr("explode(array(first, second)) AS id"),
            "id",
            "left_semi",
        )
    )
    for side in ("first", "second"):
        side_sets = candidate_sets.selectExpr(
            f"id AS {side}", f"scope AS {side}_scope", f"tokens AS {side}_tokens"
        )
        candidates = candidates.join(side_sets, side)
    scored = candidates.filter("first_scope <=> second_scope").select(
        "first", "second", jaccard("first_tokens", "second_tokens").alias("similarity")
    )
    return scored.filter(F.col("similarity") >= threshold)


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by ascending document frequency within its scope."""
    token = F.explode("tokens").alias("token")
    counts = stage(sets.select("scope", token).groupBy("scope", "token").count())
    # Repartition first: each set explodes into many rows, so a task sorting a whole file would spill to disk.
    tokens = sets.repartition(get_shuffle_partitions(sets), "id").select(
        "id", "scope", token
    )
    joined = salted_join(tokens, counts, ["scope", "token"], by=["id"])
    return joined.groupBy("id", "scope").agg(
        F.expr("sort_array(collect_list(struct(count, token))).token AS tokens")
    )


def _with_sketch(sets: DataFrame) -> DataFrame:
    """Add a 128-bit XOR sketch, stored as ``low`` and ``high``, in which each token flips one bit.

    Shared tokens flip the same bits, so the Hamming distance between two sketches is a lower bound on the size of
    the sets' symmetric difference. This prunes well up to about 100 tokens; larger sets need more exact comparisons.
    """
    hashed = sets.withColumn(
        "bits", F.expr("transform(tokens, token -> INT(pmod(hash(token), 128)))")
    )
    xor_sql = "aggregate(bits, 0L, (word, bit) -> IF(bit DIV 64 = {}, word ^ shiftleft(1L, bit % 64), word))"
    return hashed.withColumns(
        {"low": F.expr(xor_sql.format(0)), "high": F.expr(xor_sql.format(1))}
    ).drop("bits")


def _prefix_signatures(sets: DataFrame, min_sim: float) -> DataFrame:
    """Generate prefix-filter signatures from pairs of rare tokens. Similar sets always share at least one.

    Tokens must be sorted rarest first. At most ``n - ceil(min_sim * n)`` of a set's n tokens are missing from a
    similar set. Prefixes that are c + 1 tokens longer than that therefore share c + 1 tokens, two of which fall into
    the same one of c hash classes (Wang et al., "Local Similarity Search for Unstructured Text", 2016). The class
    count doubles with the set size, which keeps the signature count linear in that size. Each set emits signatures
    for its own class count and for that of its smallest possible match.

    The smaller of two similar sets shares at least ``2 * min_sim / (1 + min_sim)`` of its tokens, so in that role
    it only needs the signatures from a shorter prefix. These are flagged ``as_smaller``.
    """

    def classes(size: str) -> str:
        return f"greatest(shiftleft(1, length(bin({size})) - 1) DIV {_TOKENS_PER_CLASS}, 1)"

    sized = sets.selectExpr(
        "*",
        "size(tokens) AS size",
        f"CAST(ceil({min_sim} * size(tokens)) AS INT) AS overlap",
    )
    prefixes = sized.selectExpr(
        "*",
        f"explode(array_distinct(array({classes('size')}, {classes('overlap')}))) AS classes",
    ).withColumn(
        "rare",
        F.expr(
            "transform(slice(tokens, 1, size - overlap + INT(classes) + 1), t -> xxhash64(t))"
        ),
    )
    as_smaller = f"classes = {classes('size')} AND place <= size - ceil({2 * min_sim / (1 + min_sim)}D * size) + classes"
    token_pairs = """flatten(transform(rare, (one, place) -> transform(
        filter(slice(rare, 1, place), rarer -> pmod(rarer, classes) = pmod(one, classes)),
        rarer -> struct(xxhash64(scope, classes, rarer, one) AS signature, place AS place))))"""
    signatures = f"IF(size = 1, array(struct(xxhash64(scope, rare) AS signature, 0 AS place)), {token_pairs})"
    return prefixes.selectExpr("*", f"inline({signatures})").selectExpr(
        "signature", "id", "size", "low", "high", f"{as_smaller} AS as_smaller"
    )


def _candidate_pairs(signatures: DataFrame, min_sim: float) -> DataFrame:
    """Return the distinct ``(first, second)`` pairs that share a signature and pass the size and sketch filters.

    The vocabulary is finite, so the number of chance signature matches grows quadratically with the scope size.
    They are filtered out inside the join, before the next shuffle.
    """
    columns = ("id", "size", "low", "high")
    smaller = signatures.filter("as_smaller").selectExpr(
        "signature", *(f"{name} AS smaller_{name}" for name in columns)
    )
    hamming_distance = "bit_count(low ^ smaller_low) + bit_count(high ^ smaller_high)"
    return (
        pairs_across(signatures.drop("as_smaller"), smaller, ["signature"], "id")
        .filter(
            f"{hamming_distance} <= {(1 - min_sim) / (1 + min_sim)}D * (size + smaller_size)"
        )
        .filter(
            f"smaller_size >= {min_sim}D * size AND (smaller_size < size OR smaller_size = size AND smaller_id < id)"
        )
        .selectExpr(
            "least(id, smaller_id) AS first", "greatest(id, smaller_id) AS second"
        )
        .distinct()
    )
