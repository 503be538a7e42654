"""Load, clean, publish and inspect a money-transfer directory."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from payout_directory import plans
from payout_directory.operators.joins import union_all
from payout_directory.plans.loading import (
    banks,
    branches,
    enablement,
    payers,
    refresh,
    sync,
)
from payout_directory.plans.reports import exports, preview
from payout_directory.plans.upkeep import orphans, rewrites
from payout_directory.session import build_session
from payout_directory.sources.database import DatabaseDirectory
from payout_directory.sources.directory import Directory, ParquetDirectory, working_copy
from payout_directory.sources.jdbc import DatabaseSettings
from payout_directory.sources.partner import Credentials, WebPartner
from payout_directory.sources.sheet_files import read_sheet_folder
from payout_directory.streaming import contacts, loads, monitoring
from payout_directory.streaming.runtime import read_input_stream

# Batch and streaming jobs by name, as (input table, entry point) pairs.
LOAD_JOBS = {
    "banks": ("bank_sheet", banks.run_bank_load),
    "branches": ("branch_sheet", branches.run_branch_load),
    "payers": ("partner_response", payers.run_payer_load),
}
STREAM_JOBS = {
    "banks": ("bank_sheet", loads.start_bank_load),
    "branches": ("branch_sheet", loads.start_branch_load),
    "cash-pickup": ("partner_response", contacts.start_cash_pickup_status),
    "contact-pairs": ("partner_response", contacts.start_contact_pairing),
    "health": ("partner_response", monitoring.start_response_health),
    "outages": ("partner_response", monitoring.start_failure_tracking),
}
# Readers for the monitoring streams' current results. Streaming loads write directly to the directory tables.
STREAM_RESULT_READERS = {
    "cash-pickup": lambda target: contacts.cash_pickup_status(target).read(),
    "contact-pairs": contacts.contact_pairs,
    "health": lambda target: monitoring.response_health(target).read(),
    "outages": monitoring.failure_bursts,
}
REWRITE_JOBS = {
    "banks": rewrites.merge_banks,
    "branch-metadata": rewrites.compact_documents,
    "links": rewrites.remove_repeated_links,
    "orphans": orphans.remove_orphans,
    "payer-details": lambda target: rewrites.update_payer_details(
        target, target.read("partner_response")
    ),
}
EXPORT_JOBS = {
    "branches": exports.export_branch_directory,
    "bank-pages": exports.export_bank_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to ``--output``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(getattr(args, "limit", args.show), truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(prog="payout_directory", description=__doc__)
    parser.add_argument(
        "--directory",
        required=True,
        help="the folder with the directory's Parquet tables",
    )
    parser.add_argument(
        "--config",
        type=_read_config,
        default={},
        help="a TOML file naming a database and partners",
    )
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="change a working copy instead of the directory",
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="without --output, how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    cmd = add_command("preview", _preview)
    cmd.add_argument("table")
    cmd.add_argument("columns", nargs="*")
    cmd.add_argument("--limit", type=int, default=preview.DEFAULT_LIMIT)

    cmd = add_command("load", _load)
    cmd.add_argument("what", choices=LOAD_JOBS)
    cmd.add_argument(
        "--sheets",
        help="a folder of CSV sheets to load instead of the delivered sheet table",
    )

    add_command("refresh", _refresh)

    cmd = add_command("sync", _sync)
    cmd.add_argument("partner")
    cmd.add_argument("partner_company_id")
    cmd.add_argument("country_id")

    cmd = add_command("enable", _enable)
    cmd.add_argument("kind", help="bank or payer")
    cmd.add_argument("country_ids", nargs="+")
    cmd.add_argument("company_id")
    cmd.add_argument(
        "--skip-existing", action="store_true", help="link only what is not linked yet"
    )

    add_command("top-up", _top_up)
    add_command("onboard", _onboard).add_argument("company_id")
    add_command("tidy", _tidy).add_argument("what", choices=REWRITE_JOBS)

    cmd = add_command("export", _export)
    cmd.add_argument("what", choices=EXPORT_JOBS)
    cmd.add_argument("folder")

    cmd = add_command("stream", _stream)
    cmd.add_argument("what", choices=STREAM_JOBS)
    cmd.add_argument("inbox", help="the folder in which Parquet files arrive")
    cmd.add_argument(
        "--once",
        action="store_true",
        help="stop when the inbox has been worked through",
    )

    add_command("status", _status).add_argument("what", choices=STREAM_RESULT_READERS)

    jobs = find_jobs()
    job_help = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    cmd = add_command(
        "run",
        _run,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    cmd.add_argument("job", choices=jobs, metavar="JOB")
    return parser


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions under ``plans`` that take ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table's first rows and its size."""
    return preview.preview(
        _resolve_target(spark, args), args.table, args.columns, args.limit
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new banks, branches or payers with their metadata."""
    table, run_load = LOAD_JOBS[args.what]
    if args.sheets and args.what == "payers":
        raise ValueError("payers come from the partner's lists, not from sheets")
    target = _resolve_target(spark, args)
    result = run_load(
        (
            read_sheet_folder(spark, args.sheets, table)
            if args.sheets
            else target.read(table)
        ),
        target,
    )
    outputs = {**result.added, "rejected": result.rejected}
    return union_all(
        df.selectExpr(f"'{name}' AS written", "count(*) AS new_rows")
        for name, df in outputs.items()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load banks, branches and payers in one run."""
    return refresh.refresh(_resolve_target(spark, args))


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch one country's payers from a configured partner and load them."""
    partners = {
        name: _build_web_partner(**settings)
        for name, settings in args.config.get("partners", {}).items()
    }
    return sync.sync_country(
        _resolve_target(spark, args),
        partners,
        args.partner,
        args.partner_company_id,
        args.country_id,
    )


def _enable(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Link the banks or payers of the given countries to a client company."""
    target = _resolve_target(spark, args)
    return enablement.enable(
        target,
        args.kind,
        args.country_ids,
        args.company_id,
        skip_existing=args.skip_existing,
    )


def _top_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill missing links for each client's enabled countries."""
    return enablement.top_up(_resolve_target(spark, args))


def _onboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the latest banks and payers and enable all of them for a client."""
    return refresh.onboard(_resolve_target(spark, args), args.company_id)


def _tidy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite stored tables to remove duplicate or stale data."""
    return REWRITE_JOBS[args.what](_resolve_parquet_target(spark, args))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export branches or bank pages to a folder."""
    _require_no_database(args)
    return EXPORT_JOBS[args.what](
        spark, args.directory, None if args.dry_run else args.folder
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream files from an inbox folder, resuming from the last checkpoint."""
    table, start_query = STREAM_JOBS[args.what]
    target = _resolve_parquet_target(spark, args)
    query = start_query(
        read_input_stream(spark, args.inbox, table),
        target,
        f"{target.folder}/checkpoints/{args.what}",
    )
    if args.once:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current results of a monitoring stream."""
    return STREAM_RESULT_READERS[args.what](ParquetDirectory(spark, args.directory))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, check, model or dry-run load by name, without modifying the directory."""
    _require_no_database(args)
    return find_jobs()[args.job](spark, args.directory)


def _resolve_target(spark: SparkSession, args: argparse.Namespace) -> Directory:
    if "database" not in args.config:
        return _resolve_parquet_target(spark, args)
    if args.dry_run:
        raise ValueError("a database has no working copy for --dry-run")
    return DatabaseDirectory(
        DatabaseSettings(**args.config["database"]),
        ParquetDirectory(spark, args.directory),
    )


def _resolve_parquet_target(
    spark: SparkSession, args: argparse.Namespace
) -> ParquetDirectory:
    _require_no_database(args)
    return (
        working_copy(spark, args.directory)
        if args.dry_run
        else ParquetDirectory(spark, args.directory)
    )


def _require_no_database(args: argparse.Namespace) -> None:
    if "database" in args.config:
        raise ValueError(
            "this command works on Parquet tables only, but a database is configured"
        )


def _build_web_partner(
    base_url: str, access_token: str, secret_token: str, **limits
) -> WebPartner:
    return WebPartner(base_url, Credentials(access_token, secret_token), **limits)


def _read_config(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))
