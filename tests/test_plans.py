"""Tests for physical query plans and code paths normally reached only with large or skewed tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from payout_directory.operators import sizing
from payout_directory.operators.joins import join_on
from payout_directory.operators.pairs import pairs_across, blocked_self_join
from payout_directory.operators.skew import (
    SALTS_PER_TASK,
    left_join_skewed_children,
    repeated,
    salted_join,
)
from payout_directory.plans.feeds import contacts
from payout_directory.plans.loading import (
    banks,
    branches,
    delivery,
    payers,
    refresh,
    steps,
)
from payout_directory.plans.loading import expected_sql as loading_sql
from payout_directory.plans.loading.countries import country_by_id, filter_by_country
from payout_directory.plans.matching import bank_names, outlets
from payout_directory.plans.matching import expected_sql as matching_sql
from payout_directory.plans.reports import expected_sql as reports_sql
from payout_directory.plans.reports import exports
from payout_directory.plans.sheets import expected_sql as sheets_sql
from payout_directory.plans.sheets import profiling, repairs
from payout_directory.plans.upkeep import expected_sql as upkeep_sql
from payout_directory.plans.upkeep import findings, orphans
from payout_directory.sources.directory import read_tables, working_copy
from tests.support import assert_matches_sql, assert_rows, to_multiset, create_dataframe

SIZE_DEPENDENT_JOBS = {
    refresh.load_directory: loading_sql.TABLE_GROWTH,
    delivery.load_one_delivery: loading_sql.DELIVERY_ROWS,
    orphans.purge_orphans: upkeep_sql.PURGED_ROWS,
    bank_names.place_by_routing_number: matching_sql.BANKS_BY_ROUTING_NUMBER,
    outlets.similar_payer_names: matching_sql.SIMILAR_NAMES,
    exports.export_branch_directory: reports_sql.DENORMALIZED_BRANCHES,
    findings.conflicting_branch_metadata: upkeep_sql.CONFLICTING_FIELDS,
    findings.unlisted_branches: upkeep_sql.UNLISTED_BRANCHES,
    repairs.fill_missing_states: sheets_sql.IMPUTED_STATES,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Return a callable that lists the query plan of every DataFrame the test writes to Parquet."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args):
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda: [plan_of(df) for df in written_dfs]


def count_shuffles_with_column(column, *plans):
    return sum(
        len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan)) for plan in plans
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id % 1000 END AS key"
    return spark.range(60_000, numPartitions=8).selectExpr("id", key_expr)


def largest_partition_fraction(df):
    partition_sizes = to_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_large_table_plans_match_expected_sql(
    spark, awkward_dir, many_partitions, monkeypatch, job
):
    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    assert_matches_sql(job(spark, awkward_dir), SIZE_DEPENDENT_JOBS[job], awkward_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, many_partitions, skewed, how
):
    right = spark.range(900).selectExpr("nullif(id % 800, 5) AS key", "id AS match")
    salted = salted_join(skewed, right, ["key"], by=["id"], how=how)
    assert_rows(salted, to_multiset(join_on(skewed, right, ["key"], how)))
    assert largest_partition_fraction(salted) < 0.25


@pytest.mark.parametrize(
    "resolve", [banks.with_bank_id, branches.with_branch_id, payers.with_payer_id]
)
def test_id_resolution_spreads_skewed_name_across_partitions(
    spark, many_partitions, resolve
):
    parent_exprs = (
        ("1L AS country_id", "1L AS bank_id")
        if resolve is branches.with_branch_id
        else ("1L AS country_id",)
    )
    incoming = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "id AS response_id",
        "0 AS position",
        "STRING(id % 2 * id % 1000) AS name",
        *parent_exprs,
    )
    resolved = resolve(
        incoming,
        spark.range(1000).selectExpr("id", "STRING(id) AS name", *parent_exprs),
    )
    assert resolved.count() == 40_000
    assert largest_partition_fraction(resolved) < 0.25


def test_left_join_spreads_skewed_children_across_partitions(
    spark, many_partitions, skewed
):
    parents = spark.range(1200).toDF("key")
    joined = left_join_skewed_children(parents, skewed, "key", by=["id"])
    assert_rows(joined, to_multiset(parents.join(skewed, "key", "left")), "key", "id")
    assert largest_partition_fraction(joined) < 0.25


def test_aqe_can_split_skewed_join_to_aggregate(many_partitions, configured, skewed):
    configured(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    joined = join_on(skewed, skewed.groupBy("key").count(), ["key"]).select(
        "*", F.spark_partition_id().alias("task")
    )
    hot_key_partitions = {
        partition_id
        for key, partition_id in to_multiset(joined, "key", "task")
        if key == 7
    }
    assert len(hot_key_partitions) >= 4


def test_row_replication_spreads_copies_across_partitions(spark, many_partitions):
    copies = repeated(
        create_dataframe(
            spark, "key times", [("hot", 100_001), ("even", 2000), ("single", 1)]
        ),
        "times",
    )
    assert to_multiset(copies) == {("hot",): 100_001, ("even",): 2000, ("single",): 1}
    assert largest_partition_fraction(copies) < 0.25


def test_blocked_self_join_spreads_hot_key_across_partitions(spark):
    hot_key_rows = spark.range(600).withColumn("key", F.lit(1))
    assert (
        largest_partition_fraction(
            blocked_self_join(hot_key_rows, ["key"], "id", block_rows=40)
        )
        < 0.25
    )


def test_pairs_across_emits_each_pair_once_and_reduces_skew(spark, skewed):
    right = spark.range(900).selectExpr("id % 800 AS key", "id AS match")
    pairs = pairs_across(skewed, right, ["key"], "id", block_rows=100)
    assert_rows(pairs, to_multiset(skewed.join(right, "key")), "key", "id", "match")
    assert largest_partition_fraction(pairs) < 0.25


def test_similar_name_matching_spreads_frequent_names_across_partitions(spark):
    payer_names = spark.range(400).selectExpr(
        "id", "'Quick Cash Outlet ' || id % 2 AS name", "1L AS country_id"
    )
    fuzzy_matches = outlets.find_similar_names(payer_names).filter("similarity < 1")
    assert fuzzy_matches.count() == 200 * 200
    assert largest_partition_fraction(fuzzy_matches) < 0.25


def test_large_table_is_pruned_only_within_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 10)
    assert (
        sizing.prune_by_incoming_keys(spark.range(100), spark.range(10), "id").count()
        == 10
    )
    assert (
        sizing.prune_by_incoming_keys(spark.range(100), spark.range(11), "id").count()
        == 100
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(repairs.clean_address_bytes(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(address_bytes)]" in plan
    assert "ReadSchema: struct<row_id:bigint,address_bytes:binary>" in plan
    assert "In(country_id, [1,2])" in plan_of(
        filter_by_country(*read_tables(spark, sample_dir, "bank", "country"), [1, "2"])
    )


def test_string_country_id_filters_are_pushed_down(spark, sample_dir, plan_of):
    assert "In(id, [3,8])" in plan_of(country_by_id(spark, sample_dir, ["3", "008"]))
    assert "In(country_id, [1,2,3,8])" in plan_of(
        steps.linkable_banks(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        contacts.contact_field_census,
        contacts.flatten_contacts,
        steps.first_cash_pickups,
    ],
)
def test_response_body_is_validated_once_in_jvm_and_never_shuffled(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert plan.count("StructField(seal,") == 1
    assert "EqualTo(http_status,200)" in plan
    assert not re.search(r"\) Exchange\nInput .*body#", plan)
    assert "Python" not in plan


def test_review_sample_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(profiling.draw_review_sample(spark, sample_dir)),
    )


def test_payer_load_does_not_shuffle_entry_arrays_when_few_runs_fail(
    spark, awkward_dir, written_plans
):
    target = working_copy(spark, awkward_dir)
    payers.run_payer_load(target.read("partner_response"), target, metadata=False)
    assert count_shuffles_with_column("entries", *written_plans()) == 0


def test_new_rows_are_materialized_before_sorting_for_id_assignment(
    spark, awkward_dir, written_plans
):
    banks.load_banks(spark, awkward_dir)
    [id_assignment_plan] = [
        plan for plan in written_plans() if "rangepartitioning" in plan
    ]
    assert "hashpartitioning" not in id_assignment_plan


def test_proposed_metadata_is_not_deduplicated_again_for_join(
    spark, awkward_dir, many_partitions, plan_of
):
    countries, sheets, responses, stored_banks, stored_payers = read_tables(
        spark, awkward_dir, "country", "bank_sheet", "partner_response", "bank", "payer"
    )
    bank_metadata = banks.proposed_bank_metadata(
        banks.get_valid_bank_rows(sheets, countries), stored_banks
    )
    assert count_shuffles_with_column("bank_code", plan_of(bank_metadata)) == 1
    feed = payers.parse_feed(responses, countries)
    cash_entries = payers.with_cash_contacts(
        payers.get_valid_payer_entries(payers.validate_payer_lists(feed)), feed
    )
    assert (
        count_shuffles_with_column(
            "phone_number",
            plan_of(payers.proposed_payer_metadata(cash_entries, stored_payers)),
        )
        == 1
    )


def test_bank_lookup_and_sheet_deduplication_share_one_shuffle(
    spark, awkward_dir, many_partitions, written_plans
):
    totals = branches.resume_branch_load(spark, awkward_dir)
    assert_matches_sql(totals, loading_sql.BRANCH_TOTALS_AFTER_LOAD, awkward_dir)
    bank_lookup_plans = [
        plan
        for plan in written_plans()
        if "branch_sheet.parquet" in plan and "row_id#" in plan
    ]
    assert [count_shuffles_with_column("name", plan) for plan in bank_lookup_plans] == [
        1,
        1,
    ]


def test_salted_join_flags_duplicates_and_reduces_skew(spark, many_partitions, skewed):
    left = skewed.withColumn("cell", F.expr("nullif(id % 2, 0)"))
    right = spark.range(900).selectExpr("nullif(id % 800, 5) AS key", "id AS match")
    flagged = salted_join(left, right, ["key"], by=["id"], how="left", alike=["cell"])
    unsalted = join_on(left, right, ["key"], "left")
    assert_rows(flagged, to_multiset(unsalted), *unsalted.columns)
    deduplicated_counts = to_multiset(
        flagged.filter("NOT is_repeat"), "key", "cell", "match"
    )
    assert set(deduplicated_counts) == set(
        to_multiset(unsalted, "key", "cell", "match")
    )
    assert all(
        count == 1
        for (key, _, _), count in deduplicated_counts.items()
        if key not in (7, None)
    )
    assert max(
        deduplicated_counts.values()
    ) <= SALTS_PER_TASK * sizing.get_shuffle_partitions(left)
    assert largest_partition_fraction(flagged) < 0.25


def test_documents_are_shuffled_once_each_for_branch_and_stored_metadata_joins(
    spark, awkward_dir, many_partitions, written_plans
):
    new_metadata = branches.load_branch_metadata(spark, awkward_dir)
    assert_matches_sql(new_metadata, loading_sql.NEW_BRANCH_METADATA, awkward_dir)
    [plan] = [plan for plan in written_plans() if "branch_metadata.parquet" in plan]
    assert [
        count_shuffles_with_column(column, plan)
        for column in ("data", "digest", "_key")
    ] == [2, 0, 1]
    assert "EqualTo(company_id,7)" in plan
