"""The command line: one subcommand per job, for a scheduler or for a person.

A job that refuses its input logs the reason and exits with status 1, so that a scheduler does not
start the steps that depend on it.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from siltgate.batches import LOAD_TYPES
from siltgate.errors import SiltgateError
from siltgate.functions.times import is_batch_name
from siltgate.operators.quarantine import RunContext
from siltgate.plans import (
    failover,
    ingest,
    jobs,
    recovery,
    replay,
    report,
    retention,
    views,
)
from siltgate.session import build_session
from siltgate.settings import LOCATIONS, Settings
from siltgate.site import Site

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = (
            Settings.from_file(args.config)
            if args.config
            else Settings(args.root or "")
        )
        settings = settings.override(
            **{n: getattr(args, n) for n in (*LOCATIONS, "threshold")}
        )
    except (OSError, ValueError) as problem:
        parser.error(str(problem))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siltgate").setLevel(logging.INFO)
    site = Site(build_session(dict(args.spark)), settings)
    try:
        args.run(site, args)
        if args.then_history and site.bronze.exists():
            jobs.update_and_report(site)
    except SiltgateError as stop:
        log.error("%s", stop)
        return 1
    return 0


def _publish(site: Site, args: Namespace) -> None:
    ingest.publish_batch(
        site, site.spark.read.parquet(args.path), args.load_type, args.batch
    )


def _load(site: Site, args: Namespace) -> None:
    ingest.ingest(
        site, args.load_type, args.batch, _build_run_context(site, args), args.reload
    )


def _backlog(site: Site, args: Namespace) -> None:
    ingest.ingest_backlog(site, _build_run_context(site, args))


def _recover(site: Site, args: Namespace) -> None:
    recovered = recovery.recover(site, _build_run_context(site, args))
    recovered.orderBy("folder", "load_type").show(args.rows, truncate=False)


def _preview(site: Site, args: Namespace) -> None:
    report.preview_backlog(site).show(args.rows, truncate=False)


def _check(site: Site, args: Namespace) -> None:
    ingest.validate_table(
        site, site.spark.read.parquet(args.path), _build_run_context(site, args)
    )


def _replay(site: Site, args: Namespace) -> None:
    replay.replay(site, args.load_type, args.batches or [""])


def _rebuild(site: Site, args: Namespace) -> None:
    replay.replay_all(site)


def _failover(site: Site, _: Namespace) -> None:
    failover.fail_over(site)


def _history(site: Site, args: Namespace) -> None:
    jobs.update_history(site, args.full_refresh)


def _report(site: Site, args: Namespace) -> None:
    for title, section in report.report(site).items():
        print(title)
        section.show(args.rows, truncate=80)


def _sql(site: Site, args: Namespace) -> None:
    views.run_sql(site, args.statement).show(args.rows, truncate=80)


def _erase(site: Site, args: Namespace) -> None:
    retention.erase_departed(site, args.cutoff).show(args.rows, truncate=False)


def _adopt(site: Site, args: Namespace) -> None:
    getattr(site, args.table).adopt(args.path)


def _build_run_context(site: Site, args: Namespace) -> RunContext:
    run_id = args.run_id or site.spark.sparkContext.applicationId
    return RunContext(args.job_name or args.command, args.job_id, run_id)


def _batch_name(text: str) -> str:
    if text.strip() and not is_batch_name(text.strip()):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a time written as yyyyMMddHHmmss"
        )
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siltgate", description="Run one of a site's jobs."
    )
    parser.set_defaults(then_history=False)
    parser.add_argument(
        "--config", help="the site's TOML file; the options below override it"
    )
    parser.add_argument(
        "--threshold", type=float, help="greatest share of invalid rows to load"
    )
    parser.add_argument(
        "--spark",
        nargs=2,
        action="append",
        default=[],
        metavar=("SETTING", "VALUE"),
        help="a Spark setting, which also overrides the few that siltgate makes itself",
    )
    for name, purpose in LOCATIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", metavar="FOLDER", help=purpose
        )

    typed, named, source, traced, loading, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    typed.add_argument("load_type", choices=LOAD_TYPES)
    named.add_argument(
        "--batch", type=_batch_name, default="", help="its time as yyyyMMddHHmmss"
    )
    source.add_argument("path", help="Parquet files")
    for part in ("job-name", "job-id", "run-id"):
        traced.add_argument(
            f"--{part}", help="lineage to store with each quarantine record"
        )
    loading.add_argument(
        "--no-history",
        dest="then_history",
        action="store_false",
        help="stop at the current-state table; a later history run still sees every load",
    )
    shown.add_argument(
        "--rows", type=int, default=50, help="how many lines of a table to print"
    )

    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run: Callable, purpose: str, *parents) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(
        _publish, "put records in a landing folder, named for now", typed, source, named
    )
    load = command(
        _load, "load the newest or a named landing batch", typed, named, traced, loading
    )
    load.add_argument(
        "--reload", action="store_true", help="load it again, after a correction"
    )
    command(_backlog, "load all waiting landing batches in time order", traced, loading)
    command(
        _recover,
        "load and account for the batches that no run took",
        traced,
        loading,
        shown,
    )
    command(_preview, "show what loading the backlog would do, without doing it", shown)
    command(
        _check, "quarantine the errors of rows that belong to no batch", source, traced
    )
    command(
        _replay, "load the newest or named replicated batches", typed, loading
    ).add_argument(
        "batches",
        nargs="*",
        type=_batch_name,
        help="in the order in which to load them",
    )
    command(_rebuild, "load all replicated batches that are not loaded yet", loading)
    command(
        _failover,
        "load as much as is safe while folders are still being copied",
        loading,
    )
    command(
        _history, "carry new commits into the history and the operation log"
    ).add_argument(
        "--full-refresh", action="store_true", help="discard both and start again"
    )
    command(_report, "print the health report", shown)
    command(
        _sql, "query bronze, silver, quarantine and operation_log", shown
    ).add_argument("statement", help="Spark SQL")
    command(_erase, "erase the keys that left long ago", shown).add_argument(
        "cutoff", type=datetime.fromisoformat, help="the time by which they had left"
    )
    adopt = command(
        _adopt, "start a table from existing Parquet files, without copying them"
    )
    adopt.add_argument("table", choices=("bronze", "silver", "quarantine"))
    adopt.add_argument("path", help="Parquet files")
    return parser
