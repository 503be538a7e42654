"""Tests for approximation, sampling and search jobs against exact results computed in Python."""

from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

from payout_directory.plans.feeds.calls import approx_response_times
from payout_directory.plans.loading import branches, expected_sql
from payout_directory.plans.matching.bank_names import suggest_bank_matches
from payout_directory.plans.sheets import profiling, repairs
from payout_directory.sources.directory import read_table, working_copy
from tests.support import assert_rows, to_multiset, edit_distance, sql_rows


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_address_cleaning_drops_invalid_utf8_bytes(spark, data_dir):
    addresses = sql_rows(
        "SELECT row_id, address_bytes FROM branch_sheet WHERE address_bytes IS NOT NULL",
        data_dir,
    )
    cleaned = ((row_id, raw, raw.decode(errors="ignore")) for row_id, raw in addresses)
    expected = [
        (row_id, text, len(raw) - len(text.encode())) for row_id, raw, text in cleaned
    ]
    assert_rows(repairs.clean_address_bytes(spark, data_dir), expected)


def test_bank_suggestions_match_brute_force(spark, data_dir):
    country_ids = dict(
        sql_rows("SELECT three_char_code, min(id) FROM country GROUP BY ALL", data_dir)
    )
    banks_by_country = group_by_key(
        (row[2], row[:2])
        for row in sql_rows("FROM bank WHERE name IS NOT NULL", data_dir)
    )
    sheet_banks = sql_rows(
        "SELECT country_code, bank_name FROM branch_sheet WHERE bank_name IS NOT NULL",
        data_dir,
    )
    expected = []
    name_counts = Counter(
        (country_ids[code], name.title())
        for code, name in sheet_banks
        if code in country_ids
    )
    for (country_id, name), row_count in name_counts.items():
        if all(name != stored_name for _, stored_name in banks_by_country[country_id]):
            candidates = (
                (edit_distance(name.lower(), stored_name.lower()), bank_id)
                for bank_id, stored_name in banks_by_country[country_id]
            )
            distance, bank_id = min(
                (candidate for candidate in candidates if candidate[0] <= 2),
                default=(None, None),
            )
            expected.append((country_id, name, row_count, bank_id, distance))
    assert_rows(suggest_bank_matches(spark, data_dir), expected)


def test_approx_distinct_branch_counts_are_within_tolerance(spark, data_dir):
    named_branches = sql_rows(
        "SELECT country_code, bank_name, name FROM branch_sheet WHERE bank_name || name IS NOT NULL",
        data_dir,
    )
    rows = [(code, bank.lower(), name.lower()) for code, bank, name in named_branches]
    rows_by_country = {**group_by_key((row[0], row) for row in rows), None: rows}
    estimates_df = profiling.approx_distinct_branches(spark, data_dir)
    assert_rows(
        estimates_df,
        [(code, len(group)) for code, group in rows_by_country.items()],
        "country_code",
        "sheet_rows",
    )
    for code, _, estimate in to_multiset(estimates_df):
        exact_count = len(set(rows_by_country[code]))
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_response_time_percentiles_are_within_tolerance(spark, data_dir):
    calls = sql_rows(
        "SELECT DISTINCT response_id, msb_id, payee_code, elapsed_ms FROM partner_response",
        data_dir,
    )
    latencies = group_by_key(
        ((msb_id, "list" if code is None else "lookup"), ms)
        for _, msb_id, code, ms in calls
        if ms is not None
    )
    estimates_df = approx_response_times(spark, data_dir)
    assert_rows(
        estimates_df,
        [(*key, len(group)) for key, group in latencies.items()],
        "msb_id",
        "kind",
        "calls",
    )
    for msb_id, kind, count, *percentiles in to_multiset(estimates_df):
        assert percentiles == sorted(percentiles)
        ranked = list(enumerate(sorted(latencies[msb_id, kind]), start=1))
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate in [
                ms
                for rank, ms in ranked
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]


def test_screening_returns_only_new_branches_with_high_recall(spark, data_dir):
    new_branches = Counter(
        row[1:] for row in sql_rows(expected_sql.NEW_BRANCH_IDS, data_dir)
    )
    actual = to_multiset(branches.screen_new_branches(spark, data_dir))
    assert actual <= new_branches
    assert len(new_branches - actual) <= max(5, 0.03 * len(new_branches))


def test_saved_summary_uses_at_most_four_bytes_per_branch(spark, large_sample_dir):
    target = working_copy(spark, large_sample_dir)
    branches.save_branch_summary(target)
    files = [
        Path(path.removeprefix("file:"))
        for path in target.read("branch_summary").inputFiles()
    ]
    assert (
        0
        < sum(file.stat().st_size for file in files)
        <= 4 * target.read("bank_branch").count()
    )


def test_sample_has_up_to_five_unchanged_rows_per_sheet(spark, data_dir):
    rows = sql_rows(
        "SELECT row_id, sheet_id, name, bank_name, count(*) OVER (PARTITION BY sheet_id) FROM branch_sheet",
        data_dir,
    )
    sample_df = profiling.draw_review_sample(spark, data_dir)
    assert to_multiset(sample_df) <= Counter(rows)
    assert to_multiset(sample_df, "sheet_id") == {
        (sheet_id,): min(5, row_count) for _, sheet_id, _, _, row_count in rows
    }


def test_sample_is_unbiased_and_deterministic_per_seed(spark, sample_dir):
    sheets_df = read_table(spark, sample_dir, "branch_sheet")
    sampled_ids = to_multiset(profiling.sample_sheets(sheets_df), "row_id")
    assert sampled_ids == to_multiset(
        profiling.sample_sheets(sheets_df.repartition(7, "name")), "row_id"
    )
    assert sampled_ids != to_multiset(
        profiling.sample_sheets(sheets_df, seed=1), "row_id"
    )
    relative_rank_sql = "(rank() OVER (PARTITION BY sheet_id ORDER BY row_id) - 0.5) / count(*) OVER (PARTITION BY sheet_id)"
    relative_ranks = dict(
        sql_rows(f"SELECT row_id, {relative_rank_sql} FROM branch_sheet", sample_dir)
    )
    assert 0.46 <= mean(relative_ranks[row_id] for (row_id,) in sampled_ids) <= 0.54
