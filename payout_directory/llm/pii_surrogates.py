"""PII pseudonymisation using keyed surrogates that preserve type, gender, script and format."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm.corpus import collection_literal, unique_column_name
from payout_directory.llm.pii_detection import PiiDetector
from payout_directory.llm.pii_formats import ENTITY_KINDS, dispatch_by_kind
from payout_directory.operators.joins import union_all
from payout_directory.operators.skew import salted_join
from payout_directory.storage import stage

MAX_ATTEMPTS = 64
# After this many collisions, widen an entity's surrogate value space, e.g. by adding a syllable to names.
ATTEMPTS_PER_WIDENING = 2

_ENTITIES_TYPE = "array<struct<start: bigint, kind: string, surrogate: string>>"
_HMAC_BLOCK_BYTES = 64


def pseudonymise(
    docs: DataFrame, key: bytes | None = None, detector: PiiDetector = PiiDetector()
) -> DataFrame:
    """Replace every PII mention in ``text`` and add ``entities``: the ``start``, ``kind`` and ``surrogate`` of each.

    Each entity maps to one surrogate across the table, regardless of formatting or punctuation. Surrogates are unique
    and never equal a real entity in the table. ``start`` is a zero-based code point offset into the new text.

    Surrogates are derived from the secret ``key``, so they are consistent across tables that share a key, except after
    collisions. The key is visible in query plans. If omitted, it is derived from the full set of entities, which is
    deterministic but cannot be reproduced without those entities.

    Null, empty and PII-free texts are returned unchanged with no entities and are never shuffled. No id column is
    required, and duplicate rows are preserved. Texts are scanned in full regardless of length. An existing
    ``entities`` column is overwritten.
    """
    row_col, parsed_col, entities_col = (
        unique_column_name(docs, name) for name in ("row_no", "found", "replaced")
    )
    has_pii = detector.finds_any(F.col("text"))
    temp_columns = {
        row_col: F.monotonically_increasing_id(),
        parsed_col: detector.dissect(F.col("text")),
    }
    parsed = stage(
        docs.filter(has_pii).withColumns(temp_columns).withColumn("text", F.lit(""))
    )

    mentions = stage(
        _extract_mentions(parsed.select(row_col, parsed_col).toDF("row_no", "found"))
    )
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    formatted = salted_join(
        mentions, surrogates, ["kind", "value"], by=["row_no"]
    ).withColumn(
        "surrogate",
        dispatch_by_kind(
            F.col("kind"), lambda kind: kind.spell(F.col("text"), F.col("surrogate"))
        ),
    )
    end_offset = F.sum(F.col("gap_length") + F.length("surrogate")).over(
        Window.partitionBy("row_no").orderBy("place")
    )
    with_offsets = formatted.withColumn("start", end_offset - F.length("surrogate"))
    entities = with_offsets.groupBy("row_no").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "surrogate")))
    )

    empty_entities = collection_literal([], _ENTITIES_TYPE)
    joined = parsed.join(entities.toDF(row_col, entities_col), row_col, "left")
    joined = joined.withColumn("entities", F.coalesce(entities_col, empty_entities))
    segments = F.zip_with(
        F.col(parsed_col)["gaps"],
        "entities.surrogate",
        lambda gap, surrogate: F.concat_ws("", gap, surrogate),
    )
    rewritten = joined.withColumn("text", F.array_join(segments, "")).drop(
        row_col, parsed_col, entities_col
    )
    return (
        docs.filter(~has_pii)
        .withColumn("entities", empty_entities)
        .unionByName(rewritten)
    )


def assign_surrogates(entities: DataFrame, key: bytes | None = None) -> DataFrame:
    """Return one row per distinct ``(kind, value)`` with a unique ``surrogate`` that matches no entity's value.

    Each attempt generates a candidate for every unassigned entity, seeded by an HMAC of the entity and the attempt
    number. Candidates already in use are rejected, and ties go to the entity that sorts first. Raises ``RuntimeError``
    if entities remain unassigned after ``MAX_ATTEMPTS``, e.g. when a format's value space is exhausted.
    """
    entities = stage(entities.distinct())
    key = (
        key
        or repr(
            entities.agg(
                *(F.bit_xor(F.xxhash64(F.lit(salt), "value")) for salt in (0, 1))
            ).first()
        ).encode()
    )
    reserved = entities.selectExpr(
        "STRING(NULL) AS kind", "STRING(NULL) AS value", "value AS surrogate"
    )
    assigned, pending = [reserved.limit(0)], entities
    for attempt in range(MAX_ATTEMPTS):
        kinds = {row.kind for row in pending.select("kind").distinct().collect()}
        if not kinds:
            return union_all(assigned)
        seed = _hmac(key, F.concat_ws("\n", F.lit(attempt), "kind", "value"))
        candidates = pending.select(
            "kind",
            "value",
            _generate_surrogate(kinds, seed, attempt // ATTEMPTS_PER_WIDENING).alias(
                "surrogate"
            ),
        )
        rank = F.row_number().over(
            Window.partitionBy("surrogate").orderBy("kind", "value")
        )
        ranked = stage(
            candidates.union(reserved)
            .withColumn("won", rank == 1)
            .filter("kind IS NOT NULL")
        )
        assigned.append(ranked.filter("won").drop("won"))
        reserved = reserved.unionByName(
            assigned[-1].select("surrogate"), allowMissingColumns=True
        )
        pending = ranked.filter("NOT won")
    raise RuntimeError(
        f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _extract_mentions(parsed: DataFrame) -> DataFrame:
    gap_lengths = F.transform("found.gaps", lambda gap: F.length(gap)).alias(
        "gap_length"
    )
    zipped = F.arrays_zip(F.col("found.mentions").alias("mention"), gap_lengths)
    exploded = parsed.select(
        "row_no", F.posexplode(zipped).alias("place", "pair")
    ).filter("pair.mention IS NOT NULL")
    flattened = exploded.select("row_no", "place", "pair.gap_length", "pair.mention.*")
    return flattened.withColumn(
        "value", dispatch_by_kind(F.col("kind"), lambda kind: kind.value(F.col("text")))
    )


def _generate_surrogate(kind_names: set[str], seed: Column, slack: int) -> Column:
    def generate(bound_seed: Column) -> Column:
        kinds = (kind for kind in ENTITY_KINDS if kind.name in kind_names)
        return F.coalesce(
            *(
                F.when(
                    F.col("kind") == k.name, k.draw(F.col("value"), bound_seed, slack)
                )
                for k in kinds
            )
        )

    return let(seed, generate)


def _hmac(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 (RFC 2104) of ``message``."""
    block = (
        hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    ).ljust(_HMAC_BLOCK_BYTES, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in block)), digest), 256)
        )
    return digest
