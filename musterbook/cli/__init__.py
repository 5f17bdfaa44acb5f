"""Command-line interface. Each command runs one job, intended to be launched by a scheduler.

The exit status is 0 on success, and 1 if an upload is rejected, a table or snapshot is missing, or
a check fails.
"""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from musterbook import PROCESS_START
from musterbook.cli import commands
from musterbook.plans.entries import REPORT_YEAR
from musterbook.queries import get_all_queries
from musterbook.session import build_session
from musterbook.sources.csv_records import UnsupportedFileError
from musterbook.sources.csv_tables import UnreadableInputError
from musterbook.sources.schema import OBJECTS
from musterbook.sources.tables import MissingTableError
from musterbook.sources.workspace import Workspace
from musterbook.streaming.jobs import STREAM_JOBS
from musterbook.workflows.transform import ALL_MODELS, MalformedDatesError

log = logging.getLogger(__name__)

_EXPECTED_ERRORS = (
    commands.Failed,
    FileNotFoundError,
    UnsupportedFileError,
    MalformedDatesError,
    MissingTableError,
    UnreadableInputError,
)

# Maps each command to its handler and the options it accepts in addition to the common ones.
_COMMANDS = {
    "run": (commands.run_all, ["--inbox", "--allow-empty", "--year", "--strict"]),
    "load": (commands.load_uploads, ["--inbox", "--allow-empty", "--object", "--mode"]),
    "rejects": (commands.list_rejects, ["--inbox", "--object"]),
    "append": (commands.append_hires, ["--path", "--year"]),
    "transform": (
        commands.build_reports,
        ["--tag", "--full-refresh", "--year", "--strict"],
    ),
    "transform-catalog": (
        commands.build_from_catalog,
        ["--sources", "--schema", "--year"],
    ),
    "backup": (commands.back_up, ["--object"]),
    "backup-table": (commands.back_up_table, ["--table"]),
    "restore": (commands.restore_tables, ["--object", "--snapshot-date", "--replace"]),
    "restore-lost": (commands.restore_lost, ["--object"]),
    "recover": (commands.recover, ["--snapshot-date", "--year"]),
    "drill": (commands.rehearse_restore, ["--snapshot-date"]),
    "dedupe": (commands.remove_repeats, ["--object"]),
    "repair-dates": (commands.repair_dates, []),
    "purge": (commands.purge_expired, ["--before"]),
    "backfill": (commands.backfill, ["--only-year"]),
    "base-hires": (commands.build_base_hires, []),
    "star": (commands.build_star, []),
    "history": (commands.update_history, []),
    "summarize": (commands.summarize, []),
    "train": (commands.train, ["--test-from"]),
    "suggest": (commands.suggest, []),
    "stream": (commands.stream, ["--job", "--every", "--year"]),
    "query": (commands.query, ["--name", "--set", "--data", "--table"]),
    "export": (commands.export_table, ["--table"]),
    "publish": (commands.publish_report, []),
    "import": (commands.import_table, ["--path", "--table"]),
    "compact": (commands.compact_table, ["--table"]),
    "pending": (commands.show_pending, []),
    "unused": (commands.show_unused, []),
}
_COMMON_OPTIONS = ["--workspace", "--run-date", "--catalog"]

_OPTIONS = {
    "--workspace": {"required": True, "help": "folder for all that the jobs write"},
    "--run-date": {
        "type": date.fromisoformat,
        "default": PROCESS_START.date(),
        "help": "the date that names this run (default: today, in UTC)",
    },
    "--catalog": {"action": "store_true", "help": "also publish tables in the catalog"},
    "--inbox": {
        "help": "folder that holds the CSV uploads (default: the workspace's inbox)"
    },
    "--object": {"choices": OBJECTS, "help": "only this object (default: all three)"},
    "--mode": {
        "choices": ("strict", "quarantine", "upsert"),
        "default": "strict",
        "help": "strict refuses an upload for one bad record; the others set bad records aside",
    },
    "--path": {"required": True, "help": "a CSV file, or a folder of them"},
    "--allow-empty": {
        "action": "store_true",
        "help": "let an empty upload empty its table",
    },
    "--sources": {
        "help": 'a JSON file such as {"schema": "sdz", "tables": {"jobs": "roles"}}'
    },
    "--schema": {"default": "rdz", "help": "the catalog schema of the reports"},
    "--tag": {"default": ALL_MODELS, "help": "only the models with this tag"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild even if no source has changed",
    },
    "--year": {
        "type": int,
        "default": REPORT_YEAR,
        "help": "the year that the reports cover",
    },
    "--only-year": {"type": int, "help": "rebuild this year and leave the others"},
    "--strict": {
        "action": "store_true",
        "help": "stop if a reported hire date is malformed",
    },
    "--snapshot-date": {"type": date.fromisoformat, "help": "default: the run date"},
    "--replace": {
        "action": "store_true",
        "help": "replace the rows instead of appending",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "employees last hired before this day, in UTC, are expired",
    },
    "--test-from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "learn from the hires before this date, and test on the later ones",
    },
    "--job": {
        "required": True,
        "choices": STREAM_JOBS,
        "help": "keeps the table live.<job>",
    },
    "--every": {"help": "keep running, with a batch every '5 minutes' or the like"},
    "--name": {
        "required": True,
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "see below",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "PARAMETER=VALUE",
        "help": "a parameter of the query, such as year=2022; may be repeated",
    },
    "--data": {"help": "folder of Parquet extracts to read (default: the workspace)"},
    "--table": {"required": True, "help": "a table of the workspace, as schema.table"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    workspace = Workspace(build_session(), options.workspace, options.catalog)
    try:
        options.run(workspace, options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in [*_COMMON_OPTIONS, *options]:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _format_query_list() -> str:
    lines = [
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_all_queries().items()
    ]
    return "\n".join(["queries:", *lines])
