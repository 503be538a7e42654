"""Enable banks and payers for a client company by appending rows to the two link tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payout_directory.arguments import parse_id
from payout_directory.operators.joins import except_distinct, join_on, union_all
from payout_directory.operators.skew import repeated
from payout_directory.plans.loading.countries import filter_by_country
from payout_directory.sources.directory import Directory, working_copy
from payout_directory.sources.links import (
    LINK_TABLES,
    PAYER_LINKS,
    LinkTable,
    get_link_table,
)

DEFAULT_CLIENT_ID = 101


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current time in the session's time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def with_link_id(df: DataFrame) -> DataFrame:
    """Add ``id``, a random version 4 UUID. The value is non-deterministic until the rows are written."""
    return df.withColumn("id", F.expr("uuid()"))


def with_created_at(df: DataFrame, created_at: datetime) -> DataFrame:
    """Add a constant ``created_at`` column, which identifies the batch of links."""
    return df.withColumn(
        "created_at", F.lit(created_at.isoformat()).cast("timestamp_ntz")
    )


def repeat_payers_per_metadata_row(payers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Repeat each payer once per metadata row, across all partners."""
    return repeated(
        payers.join(metadata.groupBy(F.col("payer_id").alias("id")).count(), "id"),
        "count",
    )


def enable(
    target: Directory,
    kind: str,
    country_ids: Iterable[int | str] | None,
    company_id: int | str,
    *,
    skip_existing: bool = False,
) -> DataFrame:
    """Link a client to the banks or payers in the given countries (all if ``None``) and return the new links.

    A payer is linked once per metadata row, so payers without metadata are skipped. Existing links are not checked
    by default. With ``skip_existing``, only unlinked banks or payers are linked, once each.
    """
    link_table = get_link_table(kind)
    company_id_col = F.lit(parse_id(company_id, "company id"))
    entities = filter_by_country(
        target.read(link_table.kind), target.read("country"), country_ids
    )
    if link_table is PAYER_LINKS:
        entities = repeat_payers_per_metadata_row(
            entities.select("id"), target.read("payer_metadata")
        )
    new_links = entities.select(
        company_id_col.alias("company_id"), F.col("id").alias("entity_id")
    )
    if skip_existing:
        existing_links = link_table.to_common(target.read(link_table.table)).filter(
            F.col("company_id") == company_id_col
        )
        new_links = except_distinct(new_links, existing_links)
    return _append_links(target, link_table, new_links, get_session_time(target.spark))


def enable_banks(
    spark: SparkSession, data_dir: str, company_id: int | str = DEFAULT_CLIENT_ID
) -> DataFrame:
    """Enable every country's banks for a client in a working copy and return the new links."""
    return enable(working_copy(spark, data_dir), "bank", None, company_id)


def enable_payers(
    spark: SparkSession, data_dir: str, company_id: int | str = DEFAULT_CLIENT_ID
) -> DataFrame:
    """Enable every country's payers for a client in a working copy and return the new links."""
    return enable(working_copy(spark, data_dir), "payer", None, company_id)


def find_missing_links(
    links: DataFrame, entities: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Return the unlinked ``(company_id, entity_id)`` pairs for eligible entities in each client's enabled countries."""
    existing_links = links.select("company_id", "entity_id").distinct()
    links_with_country = existing_links.join(
        entities.selectExpr("id AS entity_id", "country_id").dropna(), "entity_id"
    )
    enabled_countries = links_with_country.select("company_id", "country_id").distinct()
    expected_links = join_on(eligible, enabled_countries, ["country_id"]).selectExpr(
        "company_id", "id AS entity_id"
    )
    return except_distinct(expected_links, existing_links)


def top_up(target: Directory) -> DataFrame:
    """Backfill each client's missing links in its enabled countries and return the new links."""
    created_at = get_session_time(target.spark)
    added = []
    for link_table in LINK_TABLES:
        entities = eligible = target.read(link_table.kind)
        if link_table is PAYER_LINKS:
            payers_with_metadata = (
                target.read("payer_metadata").selectExpr("payer_id AS id").distinct()
            )
            eligible = entities.join(payers_with_metadata, "id", "left_semi")
        missing_links = find_missing_links(
            link_table.to_common(target.read(link_table.table)), entities, eligible
        )
        added.append(
            link_table.to_common(
                _append_links(target, link_table, missing_links, created_at)
            )
        )
    return union_all(added)


def backfill_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all clients' missing links in a working copy and return the new links."""
    return top_up(working_copy(spark, data_dir))


def _append_links(
    target: Directory, link_table: LinkTable, new_links: DataFrame, created_at: datetime
) -> DataFrame:
    return target.append(
        link_table.table,
        link_table.from_common(with_created_at(with_link_id(new_links), created_at)),
    )
