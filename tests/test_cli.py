"""Tests for the CLI, run in-process against small test directories."""

import pytest

from payout_directory import cli
from tests.support import assert_rows, bank_row, lookup, write_table


@pytest.fixture
def directory(directory_with):
    return directory_with(bank=[(1, "Abc Bank", 1)], bank_sheet=[bank_row("def bank")])


def run(directory, *arguments):
    cli.main(["--directory", directory.folder, *map(str, arguments)])


def test_preview_prints_rows_and_total_count(directory, capsys):
    run(directory, "preview", "country", "name", "--limit", 1)
    assert "|Aland|         2|" in capsys.readouterr().out


def test_dry_run_does_not_modify_directory(directory):
    run(directory, "--dry-run", "load", "banks")
    assert directory.read("bank").count() == 1


def test_loads_sheet_files_into_directory(directory, tmp_path):
    (tmp_path / "country_code=AAA").mkdir()
    (tmp_path / "country_code=AAA" / "branches.csv").write_text(
        "name,bank_name,branch_code\nmain,ABC BANK,0001\n"
    )
    run(directory, "load", "branches", "--sheets", tmp_path)
    assert_rows(
        directory.read("branch_metadata"),
        [('{"BranchName":"Main","BranchCode":"0001"}', 1, 7)],
    )


def test_enable_adds_links_and_tidy_deduplicates_them(directory):
    for _ in range(2):
        run(directory, "enable", "bank", 1, 2, 150)
    assert directory.read("mto_bank").count() == 2
    run(directory, "tidy", "links")
    assert_rows(directory.read("mto_bank"), [(1, 150)], "bank_id", "company_id")


def test_stream_once_processes_available_files(directory, tmp_path):
    write_table(tmp_path / "delivery.parquet", "bank_sheet", [bank_row("ghi bank")])
    run(directory, "stream", "banks", tmp_path, "--once")
    assert_rows(directory.read("bank"), [(1, "Abc Bank", 1), (2, "Ghi Bank", 1)])


def test_status_prints_stream_results(directory, tmp_path, capsys):
    write_table(
        tmp_path / "landed.parquet", "partner_response", [lookup("P1", http_status=503)]
    )
    run(directory, "stream", "outages", tmp_path, "--once")
    run(directory, "status", "outages")
    assert (
        "|2025-03-01 00:00:00|2025-03-01 00:00:00|       1|   1|"
        in capsys.readouterr().out
    )


def test_runs_job_by_name_and_writes_output(spark, directory, tmp_path):
    run(directory, "--output", tmp_path / "result", "run", "linkable_banks")
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [(1, 1)])


@pytest.mark.parametrize(
    ("arguments", "refusal"),
    [
        (("enable", "branch", 1, 150), "cannot enable 'branch'"),
        (("sync", "acme", 5, 1), "unsupported partner 'acme'"),
        (("preview", "banks"), "unknown table 'banks'"),
        (("run", "nothing"), "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    directory, capsys, arguments, refusal
):
    with pytest.raises(SystemExit):
        run(directory, *arguments)
    assert refusal in capsys.readouterr().err


def test_loads_partners_from_config_file(directory, tmp_path, capsys):
    # The URL and tokens are dummy test values.
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        '[partners.acme]\nbase_url = "https://partner.invalid"\naccess_token = "a"\nsecret_token = "b"\n'
    )
    with pytest.raises(SystemExit):
        run(directory, "--config", config_path, "sync", "acme", 5, 77)
    assert "unknown country id 77" in capsys.readouterr().err
