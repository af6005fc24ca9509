"""The command line. A command ends with 0, with 1 if control totals do not balance, or with 2 for bad input."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from callfloor.errors import ExitCode, InputError
from callfloor.functions.grading import KpiBands
from callfloor.jobs.alias_store import AliasStore
from callfloor.jobs.anonymize_files import anonymize_files
from callfloor.jobs.clean_files import CleaningRun, clean_files
from callfloor.jobs.clean_store import FORMATS, CleanStore
from callfloor.jobs.cleaning_settings import load_cleaning_settings
from callfloor.jobs.daily import DayRange, run_daily
from callfloor.jobs.load_tables import load_exports
from callfloor.jobs.restate import restate_agents
from callfloor.jobs.rule_versions import propose_version
from callfloor.jobs.screen_files import screen_files
from callfloor.jobs.suggest_policy import (
    PolicyDraft,
    profile_files,
    evaluate_policy_on_files,
)
from callfloor.operators.calls.audit import with_grand_total
from callfloor.operators.calls.versions import RuleVersion
from callfloor.operators.privacy.policy import Policy
from callfloor.plans.catalog import REPORTS
from callfloor.session import session_builder
from callfloor.sources.csv_files import CsvFiles
from callfloor.sources.filesystem import read_json, read_text
from callfloor.sources.headers import EXPORT_HEADERS
from callfloor.sources.tables import read_table
from callfloor.streaming.cleaning import CallFileCleaner

SECRET_VARIABLE = "CALLFLOOR_SECRET"
MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace


def screen(spark: SparkSession, args: Arguments) -> ExitCode:
    """Check CSV files of any columns for physical damage, saving their good records and quarantining the others."""
    run = screen_files(spark, args.patterns, args.output)
    run.files.orderBy(run.files.exit_code.desc(), "file_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    print(f"Good records, the quarantine and the report are in {run.folder}")
    return run.exit_code


def clean(spark: SparkSession, args: Arguments) -> ExitCode:
    """Clean call-log files, writing clean rows, rejects and an audit for each."""
    return _report_run(
        clean_files(
            args.patterns,
            _create_store(spark, args),
            *load_cleaning_settings(spark, args.settings),
        )
    )


def daily(spark: SparkSession, args: Arguments) -> ExitCode:
    """Clean the files of yesterday, of one day or of a range of days, and log a status for each."""
    days = DayRange.parse(args.first, args.last)
    sites = (
        spark.createDataFrame([(site,) for site in args.sites], "site_id bigint")
        if args.sites
        else None
    )
    lookups, rules = load_cleaning_settings(spark, args.settings)
    return _report_run(
        run_daily(
            args.input,
            days,
            _create_store(spark, args),
            lookups,
            rules,
            sites,
            args.run_id,
        )
    )


def watch(spark: SparkSession, args: Arguments) -> ExitCode:
    """Clean call-log files as they land in a folder."""
    job = CallFileCleaner(
        _create_store(spark, args), *load_cleaning_settings(spark, args.settings)
    )
    first_batch = job.next_batch()
    job.start(job.watch(args.input), args.every).awaitTermination()
    run = job.run_since(first_batch)
    return ExitCode.OK if run.files.isEmpty() else _report_run(run)


def restate(spark: SparkSession, args: Arguments) -> None:
    """Bring stored clean calls in line with a changed agent crosswalk."""
    lookups, _ = load_cleaning_settings(spark, args.settings)
    changes = restate_agents(_create_store(spark, args), lookups.agents)
    changes.groupBy("agent_code", "old_employee_id", "employee_id").count().show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def compare_rules(spark: SparkSession, args: Arguments) -> None:
    """Show what a new version of the cleaning settings would change in the call log, and put it on record."""
    old, new = (
        RuleVersion(*load_cleaning_settings(spark, path))
        for path in (args.old, args.new)
    )
    changes = propose_version(
        read_table(spark, args.tables, "call_log"), old, new, args.reason, args.output
    )
    changes.filter("gained + lost > 0").drop("rule_action").orderBy(
        "project", "rule"
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def anonymize(spark: SparkSession, args: Arguments) -> ExitCode:
    """Write anonymized copies of CSV and text files under a policy."""
    policy = Policy.from_dict(read_json(spark, args.policy))
    aliases = AliasStore(spark, args.aliases, args.buckets)
    run = anonymize_files(
        spark, args.patterns, policy, _read_secret(spark, args), args.output, aliases
    )
    shown = run.files.select(
        "file_name", "total_rows", "replacements.*", "bad_records", "damage", "skipped"
    )
    shown.show(MAX_DISPLAY_ROWS, truncate=False)
    return run.exit_code


def adopt_aliases(spark: SparkSession, args: Arguments) -> None:
    """Take over another tool's aliases, from CSV files with the columns prefix, key, number and spelling."""
    columns = ["prefix", "key", "number", "spelling"]
    mapping = (
        CsvFiles.read(spark, args.patterns)
        .requiring(columns)
        .all_usable()
        .select(columns)
    )
    AliasStore(spark, args.aliases, args.buckets).adopt(
        mapping.withColumnRenamed("key", "name_key")
    )


def suggest_policy(spark: SparkSession, args: Arguments) -> None:
    """Draft an anonymization policy from the column names and contents of CSV files, and show its evidence."""
    if args.trial:
        evidence = evaluate_policy_on_files(spark, args.patterns, args.output)
    else:
        evidence = PolicyDraft(
            profile_files(spark, args.patterns), args.output
        ).evidence
    evidence.orderBy("table_name", "column_name").show(MAX_DISPLAY_ROWS, truncate=False)
    print(
        "Read the draft before using it. Columns that are joined to each other need the same prefix."
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Add CSV exports to a source table for the reports. A file whose name has been loaded before is left out."""
    files = load_exports(spark, args.patterns, args.table, args.tables, args.site)
    files.orderBy("added", "file_name").show(MAX_DISPLAY_ROWS, truncate=False)


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a named report on the source tables, and show or save its rows."""
    function = REPORTS[args.name]
    accepted = inspect.signature(function).parameters
    if "output" in accepted and not args.output:
        raise InputError(f"{args.name} keeps files, so it needs --output")
    days = args.period and DayRange.parse(*args.period)
    options = {
        "output": args.output,
        "period": days and (days.first, days.last),
        "bands": args.bands and KpiBands.from_dict(read_json(spark, args.bands)),
        "secret": _read_secret(spark, args) if "secret" in accepted else None,
    }
    given = {name: value for name, value in options.items() if value}
    if unused := [f"--{name}" for name in given if name not in accepted]:
        raise InputError(f"{args.name} does not take {', '.join(unused)}")
    rows = function(spark, args.tables, **given)
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _create_store(spark: SparkSession, args: Arguments) -> CleanStore:
    return CleanStore(
        spark, args.output, args.format, args.keep, args.vietnamese_headers, args.gzip
    )


def _read_secret(spark: SparkSession, args: Arguments) -> str:
    """The token secret. It is never an argument itself, since arguments show in process lists and logs."""
    secret = (
        read_text(spark, args.secret_file).strip()
        if args.secret_file
        else os.environ.get(SECRET_VARIABLE)
    )
    if not secret:
        raise InputError(
            f"give the token secret with --secret-file or in {SECRET_VARIABLE}"
        )
    return secret


def _report_run(run: CleaningRun) -> ExitCode:
    if run.files.isEmpty():
        raise InputError("there is no file to clean")
    cleaned = with_grand_total(run.files.filter("balanced IS NOT NULL"))
    cleaned.orderBy(cleaned.batch != "TOTAL", "batch").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    if run.exit_code != ExitCode.OK:
        failed = run.files.filter("exit_code > 0").select(
            "batch", "outcome", "problem", "bad_records", "swallowed_rows"
        )
        failed.orderBy("batch").show(MAX_DISPLAY_ROWS, truncate=False)
    return run.exit_code


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="callfloor", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., ExitCode | None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("patterns", nargs="+", help="files, folders or glob patterns")

    cleaning = argparse.ArgumentParser(add_help=False)
    cleaning.add_argument(
        "--settings",
        required=True,
        help="JSON file with the rule settings and lookup lists",
    )
    cleaning.add_argument(
        "--output", required=True, help="folder for clean rows, rejects and the audit"
    )
    cleaning.add_argument("--format", choices=FORMATS, default="csv")
    cleaning.add_argument(
        "--keep",
        action="append",
        default=[],
        metavar="COLUMN",
        help="an extra column to carry along",
    )
    cleaning.add_argument(
        "--vietnamese-headers",
        action="store_true",
        help="name the clean columns in Vietnamese",
    )
    cleaning.add_argument(
        "--gzip", action="store_true", help="compress the clean rows and the rejects"
    )

    secret = argparse.ArgumentParser(add_help=False)
    secret.add_argument(
        "--secret-file",
        help=f"file with the token secret (default: ${SECRET_VARIABLE})",
    )

    aliases = argparse.ArgumentParser(add_help=False)
    aliases.add_argument(
        "--aliases",
        required=True,
        help="private folder that keeps pseudonyms stable between runs",
    )
    aliases.add_argument(
        "--buckets",
        type=int,
        help="buckets of a new alias store (default: the shuffle partitions)",
    )

    options = command(screen, files)
    options.add_argument(
        "--output",
        required=True,
        help="folder in which each run gets a folder of its own",
    )

    command(clean, files, cleaning)

    options = command(daily, cleaning)
    options.add_argument("first", nargs="?", help="yyyy-mm-dd (default: yesterday)")
    options.add_argument("last", nargs="?", help="yyyy-mm-dd, included")
    options.add_argument(
        "--input", required=True, help="folder of call_log_<date>[_<site>].csv files"
    )
    options.add_argument(
        "--site",
        dest="sites",
        action="append",
        type=int,
        help="a site that owes a file a day",
    )
    options.add_argument(
        "--run-id", help="repeat it when retrying, so that the run is logged once"
    )

    options = command(watch, cleaning)
    options.add_argument(
        "--input", required=True, help="folder in which the files land"
    )
    options.add_argument(
        "--every",
        help='keep running at this interval, such as "5 minutes" (default: catch up and stop)',
    )

    command(restate, cleaning)

    options = command(compare_rules)
    options.add_argument("old", help="JSON file with the settings in force")
    options.add_argument("new", help="JSON file with the proposed settings")
    options.add_argument("--reason", required=True, help="why the rules should change")
    options.add_argument("--tables", required=True, help="folder of the source tables")
    options.add_argument(
        "--output",
        required=True,
        help="folder for the record of versions and the changed calls",
    )

    options = command(anonymize, files, secret, aliases)
    options.add_argument(
        "--policy", required=True, help="JSON file with a method per column name"
    )
    options.add_argument(
        "--output", required=True, help="folder for the copies and the report"
    )

    command(adopt_aliases, files, aliases)

    options = command(suggest_policy, files)
    options.add_argument("--output", required=True, help="new JSON file for the draft")
    options.add_argument(
        "--trial",
        action="store_true",
        help="also apply the draft and count the data that survives",
    )

    options = command(load, files)
    options.add_argument("--table", required=True, choices=list(EXPORT_HEADERS))
    options.add_argument("--tables", required=True, help="folder of the source tables")
    options.add_argument(
        "--site", type=int, default=1, help="the site of exports that name none"
    )

    options = command(report, secret)
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in REPORTS.items()
    )
    options.add_argument(
        "name", choices=list(REPORTS), metavar="NAME", help="one of the reports below"
    )
    options.add_argument("--tables", required=True, help="folder of the source tables")
    options.add_argument(
        "--save",
        help="new folder for the rows as Parquet (default: show the first ones)",
    )
    options.add_argument(
        "--output",
        help="folder for the files or state; required by a report that keeps any",
    )
    options.add_argument(
        "--period",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the reporting or training days",
    )
    options.add_argument(
        "--bands", help="JSON file with another version of the KPI bands"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    try:
        return args.run(session_builder().getOrCreate(), args) or ExitCode.OK
    except InputError as error:
        problem = str(error)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        problem = error.getMessage()
    print(f"callfloor: {problem}", file=sys.stderr)
    return ExitCode.BAD_INPUT
