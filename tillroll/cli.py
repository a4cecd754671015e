"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.branch_reports import run_branch_reports, run_staged_reports
from tillroll.plans.conversion import run_conversion
from tillroll.plans.dashboard import run_extract
from tillroll.plans.history import merge_uploads
from tillroll.plans.masters import missing_branches, run_master_merge, run_masters
from tillroll.plans.menu_history import run_menu_history
from tillroll.plans.period_folders import run_export
from tillroll.plans.refresh import run_refresh
from tillroll.plans.snapshots import run_snapshots
from tillroll.plans.weekly import run_weekly
from tillroll.reports.layouts import REPORTS
from tillroll.schemas import KINDS
from tillroll.session import create_session
from tillroll.sinks.outputs import Outputs
from tillroll.sources.selection import read_export_table
from tillroll.storage import tidying_up
from tillroll.streaming.live import STREAMING_JOBS, follow

# Exit code for a job that completed but could not publish a master report.
EXIT_MASTER_WITHHELD = 3

QUERY_PACKAGES = (
    "sources",
    "reports",
    "plans",
    "audits",
    "analytics",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    modules = (
        import_module(f"tillroll.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, input_root: str, query: str) -> DataFrame:
    """Run a query by name. Use the ``list`` command to see the available queries."""
    return discover_queries()[query](spark, input_root)


def load_table(
    spark: SparkSession, input_root: str, branch: str, month: str, kind: str
) -> DataFrame:
    """Read the current upload for a given branch, month and table kind."""
    return read_export_table(spark, input_root, branch, month, KINDS[kind])


COMMANDS = {
    "weekly": run_weekly,
    "refresh": run_refresh,
    "convert": run_conversion,
    "reports": run_branch_reports,
    "staged-reports": run_staged_reports,
    "merge-master": run_master_merge,
    "masters": run_masters,
    "snapshots": run_snapshots,
    "history": merge_uploads,
    "menu-history": run_menu_history,
    "export": run_export,
    "dashboard": run_extract,
    "follow": follow,
    "load": load_table,
    "query": run_query,
}


def _encodings(text: str) -> dict[str, str]:
    encodings = dict(pair.split("=") for pair in text.split(","))
    if unknown_kinds := sorted(encodings.keys() - KINDS.keys()):
        raise argparse.ArgumentTypeError(f"no such kind: {', '.join(unknown_kinds)}")
    return encodings


def _period(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


# Maps job parameters to CLI options. An option is required if its parameter has no default.
OPTIONS = {
    "input_root": (
        "--input",
        {"metavar": "ROOT", "help": "folder or URI of the tables and files"},
    ),
    "output_root": (
        "--output",
        {"metavar": "ROOT", "help": "folder or URI for the results"},
    ),
    "run_date": ("--run-date", {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}),
    "periods": ("--periods", {"type": _period, "nargs": "+", "metavar": "YYYY-MM"}),
    "encodings": ("--encodings", {"type": _encodings, "metavar": "KIND=ENCODING,..."}),
    "list_deletable": (
        "--list-deletable",
        {"action": "store_true", "help": "log spent uploads"},
    ),
    "all_masters": (
        "--all-masters",
        {"action": "store_true", "help": "of all six reports"},
    ),
    "tables_root": (
        "--tables",
        {"metavar": "ROOT", "help": "output of a conversion or export"},
    ),
    "converted_on": (
        "--converted-on",
        {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    ),
    "backfill": (
        "--backfill",
        {"action": "store_true", "help": "ignore later arrivals"},
    ),
    "files_per_batch": ("--files-per-batch", {"type": int, "metavar": "N"}),
    "result": ("--result", {"choices": STREAMING_JOBS}),
    "branch": ("--branch", {}),
    "month": ("--month", {"metavar": "MMYY"}),
    "kind": ("--kind", {"choices": KINDS}),
    "query": ("--name", {"choices": discover_queries(), "metavar": "QUERY"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe the queries.")
    for name, job in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_plain_doc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                flag, kwargs = OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                default = None if required else parameter.default
                command.add_argument(
                    flag,
                    dest=parameter.name,
                    required=required,
                    default=default,
                    **kwargs,
                )
        command.add_argument(
            "--save", metavar="PATH", help="new folder for the result, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    save_path = options.pop("save")
    num_rows = options.pop("show")
    spark = create_session(f"tillroll {command}")
    with tidying_up(spark):
        result = COMMANDS[command](spark, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        result.show(num_rows, truncate=False)
        if COMMANDS[command] not in (run_weekly, run_master_merge, run_masters):
            return 0
        return _report_master_status(
            result, Outputs(options["output_root"], options["run_date"]), num_rows
        )


def _report_master_status(status: DataFrame, outputs: Outputs, num_rows: int) -> int:
    """Print the missing branches for each unpublished master report and return the exit code."""
    unpublished = (
        status.filter("NOT published").selectExpr("collect_set(report)").first()[0]
    )
    for report in REPORTS:
        if report.name in unpublished:
            print(f"{report.master_name} is withheld for want of:")
            missing = missing_branches(status.sparkSession, report, outputs)
            missing.orderBy("period", "list_pos").show(num_rows, truncate=False)
    return EXIT_MASTER_WITHHELD if unpublished else 0


def _get_doc_summary(function: Callable) -> str:
    return _get_plain_doc(function).splitlines()[0]


def _get_plain_doc(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")
