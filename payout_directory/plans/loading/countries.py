"""Resolve the country codes and ids supplied by sheets, payer lists and callers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payout_directory.arguments import parse_id
from payout_directory.sources.directory import Directory, read_table

DEFAULT_COUNTRY_IDS = ("3", "8", "008", "061", "62", "63", "999")


def with_country_id(
    df: DataFrame, countries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``country_id``: the lowest id whose code equals ``country_code`` exactly.

    Rows with an unknown code are dropped, or kept with a null id if ``how`` is ``"left"``.
    """
    country_lookup = countries.groupBy(
        F.col("three_char_code").alias("country_code")
    ).agg(F.min("id").alias("country_id"))
    return df.join(country_lookup, "country_code", how)


def filter_countries_by_id(
    countries: DataFrame, country_ids: Iterable[int | str]
) -> DataFrame:
    """Filter countries by id and add ``load_country_id``, the id under which loads store each country's rows."""
    requested = countries.filter(
        F.col("id").isin(_parse_country_ids(country_ids))
    ).withColumn("country_code", F.col("three_char_code"))
    return with_country_id(requested, countries, "left").selectExpr(
        *countries.columns, "country_id AS load_country_id"
    )


def country_by_id(
    spark: SparkSession,
    data_dir: str,
    country_ids: Iterable[int | str] = DEFAULT_COUNTRY_IDS,
) -> DataFrame:
    """Look up countries by integer or numeric string id. Unknown ids return no row; malformed ids raise an error."""
    return filter_countries_by_id(read_table(spark, data_dir, "country"), country_ids)


def find_country(directory: Directory, country_id: int | str) -> Row:
    """Return the country with this id, including ``load_country_id``. Raise ``ValueError`` if the id is unknown."""
    country = filter_countries_by_id(directory.read("country"), [country_id]).first()
    if country is None:
        raise ValueError(f"unknown country id {country_id}")
    return country


def filter_by_country(
    df: DataFrame, countries: DataFrame, country_ids: Iterable[int | str] | None = None
) -> DataFrame:
    """Filter banks or payers to the given countries, or to all known countries if ``country_ids`` is ``None``."""
    if country_ids is not None:
        df = df.filter(F.col("country_id").isin(_parse_country_ids(country_ids)))
    return df.join(countries.selectExpr("id AS country_id"), "country_id", "left_semi")


def _parse_country_ids(country_ids: Iterable[int | str]) -> list[int]:
    raw_ids = [country_ids] if isinstance(country_ids, int | str) else country_ids
    return [parse_id(value, "country id") for value in raw_ids]
