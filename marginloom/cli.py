"""Reports and jobs on the unit economics of an online store, run on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs.catalog import register_views
from marginloom.jobs.daily_profit import DailyProfit
from marginloom.jobs.dashboard import DEFAULT_BRAND, export_dashboard
from marginloom.jobs.read_only_sql import run_query
from marginloom.jobs.refresh import STAGES, RefreshJob
from marginloom.jobs.store import load_csv
from marginloom.jobs.subject_validation import format_check_messages
from marginloom.jobs.validation import CHECKS
from marginloom.plans import PLANS, TOPICS, checks, publishing
from marginloom.session import build_session
from marginloom.settings import REPORTING_PERIOD, DEFAULT_SUBJECTS, Period, Subjects
from marginloom.sources.schemas import STORE_TABLES
from marginloom.streaming.advertising import SpendGuardrail
from marginloom.streaming.charges import FeeSettlement, RefundRestatement
from marginloom.streaming.line_ledger import LineLedger
from marginloom.streaming.orders import CustomerRevenue, DailySales
from marginloom.warehouse import Warehouse

LIVE_TABLES = {
    "daily_sales": DailySales,
    "customer_value": CustomerRevenue,
    "refund_restatement": RefundRestatement,
    "fee_settlement": FeeSettlement,
    "spend_guardrail": SpendGuardrail,
    "line_ledger": LineLedger,
}

_CHECKS_FAILED, _BAD_REQUEST = 1, 2

# What Spark puts between an error message and the query plan that it appends.
_PLAN_SEPARATOR = ";\n"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    request = _build_parser().parse_args(arguments)
    try:
        return request.action(request) or 0
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        IsADirectoryError,
        ValueError,
    ) as error:
        print(
            f"marginloom: {str(error).partition(_PLAN_SEPARATOR)[0]}", file=sys.stderr
        )
        return _BAD_REQUEST


def _list(_: argparse.Namespace) -> None:
    """List the reports and jobs that `run` accepts."""
    for topic in TOPICS:
        print(f"\n{topic.__doc__}")
        for name, plan in PLANS.items():
            if plan.__module__ == topic.__name__:
                print(f"  {name:30}{plan.__doc__}")


def _run(request: argparse.Namespace) -> None:
    """Run a report or job by name."""
    plan = PLANS[request.plan]
    given = {
        "output": request.output,
        "period": request.period and _get_period(request),
    }
    options = {name: value for name, value in given.items() if value}
    accepted = inspect.signature(plan).parameters.keys()
    if unknown := options.keys() - accepted:
        raise ValueError(f"{request.plan} takes no --{min(unknown)}")
    if "output" in accepted and not (request.output or request.save):
        raise ValueError(
            f"{request.plan} writes tables: give --output, or --save to keep just its result"
        )
    _output_result(plan(_get_session(request), request.tables, **options), request)


def _sql(request: argparse.Namespace) -> None:
    """Answer a query, SHOW TABLES or DESCRIBE over raw.<table>, model.<table> and analytics.<view>."""
    spark = _get_session(request)
    register_views(spark, request.tables)
    _output_result(run_query(spark, request.statement), request)


def _build(request: argparse.Namespace) -> None:
    """Rebuild the typed, compressed store from the tables and profile its columns."""
    profile = publishing.warehouse_build(
        _get_session(request), request.tables, request.output, request.by_day
    )
    _output_result(profile, request)


def _load(request: argparse.Namespace) -> None:
    """Replace one raw table with headerless CSV, read under the table's declared types."""
    line_end = "\r\n" if request.crlf else "\n"
    rows = load_csv(
        _get_session(request), request.csv, request.tables, request.table, line_end
    )
    print(f"loaded {rows.count()} rows into {request.table}")


def _validate(request: argparse.Namespace) -> int:
    """Run all checks, and end with status 1 if any fails."""
    report = checks.validation_report(
        _get_session(request), request.tables, _get_period(request)
    )
    return _print_check_results(report, CHECKS)


def _validate_subjects(request: argparse.Namespace) -> int:
    """Check the business patterns for the named subjects, and end with status 1 if any fails."""
    subjects = Subjects(
        **{name: getattr(request, name) for name in vars(DEFAULT_SUBJECTS)}
    )
    report = checks.subject_validation(
        _get_session(request), request.tables, subjects, _get_period(request)
    )
    return _print_check_results(report, format_check_messages(subjects))


def _print_check_results(report: DataFrame, messages: Mapping[str, str]) -> int:
    outcomes = {row.check_name: row for row in report.collect()}
    for name, message in messages.items():
        observed = outcomes[name].observed
        verdict = "PASS" if outcomes[name].passed else "FAIL"
        print(
            f"{verdict} {name:22} {'-' if observed is None else round(observed, 4):>9}  {message}"
        )
    failed = [name for name in messages if not outcomes[name].passed]
    if failed:
        print(
            f"{len(failed)} of {len(messages)} checks failed: {', '.join(failed)}",
            file=sys.stderr,
        )
    return _CHECKS_FAILED if failed else 0


def _export(request: argparse.Namespace) -> None:
    """Write the dashboard's JSON snapshot."""
    with Warehouse.staged(_get_session(request), request.tables) as warehouse:
        export_dashboard(warehouse, request.output, request.brand, _get_period(request))
    print(f"wrote {request.output}")


def _refresh(request: argparse.Namespace) -> None:
    """Build, validate and export, skipping the stages that an earlier run finished."""
    refresh = RefreshJob(
        _get_session(request),
        request.tables,
        request.output,
        request.brand,
        _get_period(request),
    )
    stages = refresh.run(request.stop_after)
    print(f"ran {', '.join(stages)}" if stages else "nothing left to do")


def _deliver(request: argparse.Namespace) -> None:
    """Apply a folder of new orders, charges and ads to the stored daily profit table."""
    spark = _get_session(request)
    is_new = DailyProfit(spark, request.output).apply(
        request.number, Warehouse(spark, request.tables)
    )
    print(f"delivery {request.number} {'applied' if is_new else 'was applied before'}")


def _follow(request: argparse.Namespace) -> None:
    """Keep a live table current as files are added to the raw tables."""
    live = LIVE_TABLES[request.live_table](
        _get_session(request), request.tables, request.output
    )
    live.start(request.every).awaitTermination()


def _get_session(request: argparse.Namespace) -> SparkSession:
    # spark-submit starts the JVM itself and hands over its port.
    is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    cores = None if is_submitted else request.cores
    return SparkSession.getActiveSession() or build_session(cores, dict(request.conf))


def _get_period(request: argparse.Namespace) -> Period:
    return Period(*request.period) if request.period else REPORTING_PERIOD


def _output_result(result: DataFrame, request: argparse.Namespace) -> None:
    if request.save:
        result.write.parquet(request.save, compression="zstd")
    else:
        result.show(request.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marginloom", description=__doc__)
    parser.add_argument(
        "--cores", type=int, default=os.cpu_count(), help="cores to use on one machine"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    dated, shown, branded = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    dated.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help=f"reporting period (default: {REPORTING_PERIOD.start} {REPORTING_PERIOD.end})",
    )
    shown.add_argument(
        "--rows", type=int, default=100, help="rows to print (default: %(default)s)"
    )
    shown.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to this new Parquet folder instead",
    )
    branded.add_argument(
        "--brand", default=DEFAULT_BRAND, help="the name that the dashboard shows"
    )

    def command(
        action: Callable, *options: argparse.ArgumentParser, **choice: Collection[str]
    ) -> argparse.ArgumentParser:
        """A command on a folder of tables, named after its action and preceded by any `choice`."""
        name = action.__name__.lstrip("_").replace("_", "-")
        purpose = action.__doc__
        added = commands.add_parser(
            name, parents=options, help=purpose, description=purpose
        )
        added.set_defaults(action=action)
        for argument, names in choice.items():
            added.add_argument(argument, choices=names, metavar=argument)
        added.add_argument("tables", help="the folder that holds the raw tables")
        return added

    commands.add_parser("list", help=_list.__doc__).set_defaults(action=_list)
    command(_run, dated, shown, plan=PLANS).add_argument(
        "--output", help="where a job writes"
    )
    command(_sql, shown).add_argument("statement", help="the query")
    build = command(_build, shown)
    build.add_argument("output", help="the folder of the store")
    build.add_argument(
        "--by-day", action="store_true", help="give orders and ads a folder per day"
    )
    load = command(_load, table=STORE_TABLES)
    load.add_argument("csv", help="a CSV file, or a folder of them")
    load.add_argument(
        "--crlf",
        action="store_true",
        help="lines end in a carriage return and a line feed",
    )
    command(_validate, dated)
    named = command(_validate_subjects, dated)
    for subject, usual in vars(DEFAULT_SUBJECTS).items():
        form = {date: {"type": date.fromisoformat}, tuple: {"nargs": "+"}}.get(
            type(usual), {}
        )
        named.add_argument(
            f"--{subject.replace('_', '-')}",
            default=usual,
            help="default: %(default)s",
            **form,
        )
    command(_export, dated, branded).add_argument("output", help="the JSON file")
    refresh = command(_refresh, dated, branded)
    refresh.add_argument(
        "output", help="the folder for the store, the report and the snapshot"
    )
    refresh.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    deliver = command(_deliver)
    deliver.add_argument("output", help="the folder of the daily profit table")
    deliver.add_argument(
        "--number",
        type=int,
        required=True,
        help="the delivery's number, counted from 1",
    )
    follow = command(_follow, live_table=LIVE_TABLES)
    follow.add_argument(
        "output", help="the folder of the live table and its checkpoint"
    )
    follow.add_argument(
        "--every", help='an interval such as "5 minutes" (default: stop once caught up)'
    )
    return parser
