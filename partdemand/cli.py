"""Supply and demand analytics for electronic components."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partdemand.jobs import (
    catalog,
    categories,
    full_run,
    ingest,
    inventory,
    registry,
    training,
)
from partdemand.jobs.documents import publish_catalog_documents
from partdemand.jobs.market import append_market_run
from partdemand.jobs.market_tables import store_market
from partdemand.operators.scoring import HISTORY_MONTHS
from partdemand.plans.directory import discover_queries
from partdemand.session import get_session
from partdemand.sources.schemas import INPUT_TABLES
from partdemand.sources.scratch import scratch_scope
from partdemand.sources.store import publish
from partdemand.sources.tables import Tables
from partdemand.streaming import catalog as catalog_streams
from partdemand.streaming import market, monitoring

# Job parameters, other than input tables and the output directory, are exposed as CLI options.
BATCH_JOBS = {
    "ingest-snapshots": ingest.ingest_snapshots,
    "check-captures": ingest.check_captures,
    "audit-pages": ingest.audit_pages,
    "validate-offers": ingest.validate_offers,
    "merge-demand": ingest.merge_demand_history,
    "add-manufacturers": registry.add_manufacturers,
    "delete-manufacturers": registry.delete_manufacturers,
    "apply-edits": registry.apply_manufacturer_edits,
    "discover-categories": categories.discover_categories,
    "refresh-categories": categories.refresh_categories,
    "build-catalog": catalog.build_catalog,
    "append-catalog-run": catalog.append_catalog_run,
    "append-market-run": append_market_run,
    "upsert-catalog": catalog.upsert_catalog,
    "publish-documents": publish_catalog_documents,
    "store-market": store_market,
    "rate-stored": inventory.rate_stored_market,
    "rate-inventory": inventory.rate_inventory,
    "rate-pages": inventory.rate_inventory_from_pages,
    "find-hottest": full_run.find_hottest_parts,
    "forecast-demand": training.forecast_demand,
    "predict-turning-hot": training.predict_turning_hot,
    "cluster-shapes": training.cluster_demand_shapes,
    "estimate-prices": training.estimate_prices,
}

# Maps each command to its streaming job and the tables it reads as streams.
STREAMING_JOBS = {
    "stream-catalog": (catalog_streams.stream_catalog, ["snapshots"]),
    "stream-timeouts": (catalog_streams.stream_listing_timeouts, ["snapshots"]),
    "stream-categories": (catalog_streams.stream_new_categories, ["snapshots"]),
    "stream-inventory": (market.stream_inventory, ["watchlist"]),
    "stream-scores": (market.stream_demand_scores, ["demand"]),
    "stream-stock": (market.stream_current_stock, ["offers"]),
    "stream-requests": (monitoring.stream_request_windows, ["watchlist"]),
    "stream-sessions": (monitoring.stream_capture_sessions, ["snapshots"]),
    "stream-fulfilment": (
        monitoring.stream_request_fulfilment,
        ["watchlist", "offers"],
    ),
}

OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day that counts as today",
    },
    "base_url": {
        "help": "the address of the site, against which its links are resolved"
    },
    "months": {
        "type": int,
        "choices": HISTORY_MONTHS,
        "help": "how much search history to use",
    },
    "manufacturer": {"help": "only this manufacturer"},
    "names": {"nargs": "+", "required": True, "help": "manufacturers"},
    "parts": {"nargs": "+", "help": "part numbers to rate instead of the watchlist"},
    "count": {"type": int, "help": "how many parts to name"},
    "captured_before": {"help": "only pages captured before this timestamp"},
    "strict": {
        "action": "store_true",
        "help": "do not store a listing whose end was cut off",
    },
    "before_month": {
        "type": date.fromisoformat,
        "help": "hold back this day's month and later",
    },
    "buckets": {"type": int, "help": "the number of buckets of the stored market"},
    "stall_seconds": {
        "type": int,
        "help": "give a listing up after so long without a new page",
    },
    "max_delay": {
        "help": "ignore rows later than this, such as '3 days', to bound the state"
    },
    "every": {"help": "keep running and poll at this interval, such as '1 minute'"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    tables = Tables(get_session(), args.input, dict(args.table))
    with scratch_scope(tables.spark):
        result = (
            _run_report(tables, args)
            if args.command == "report"
            else _run_job(tables, args)
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif args.show:
            result.show(args.show, truncate=40)


def _run_report(tables: Tables, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.query]
    result = query(tables.spark, tables.root, **_provided_options(query, args))
    return publish(result, f"{args.output}/{args.query}")


def _run_job(tables: Tables, args: argparse.Namespace) -> DataFrame | StreamingQuery:
    def to_dataframe(column: str, values: list[str]) -> DataFrame:
        return tables.spark.range(1).select(F.explode(F.lit(values)).alias(column))

    job_kwargs = _provided_options(args.job, args) | {"output": args.output}
    for name in inspect.signature(args.job).parameters:
        if name == "tables":
            job_kwargs[name] = tables
        elif name in args.streamed:
            job_kwargs[name] = tables.stream(name, args.files_per_batch)
        elif name in INPUT_TABLES:
            job_kwargs[name] = tables.read(name)
        elif name == "names":
            job_kwargs[name] = to_dataframe("manufacturer", args.names)
        elif name == "parts" and args.parts:
            job_kwargs[name] = to_dataframe("part_id", args.parts)
        elif name == "parts":
            job_kwargs[name] = tables.read("watchlist")
    return args.job(**job_kwargs)


def _option_names(function: Callable) -> list[str]:
    return [name for name in inspect.signature(function).parameters if name in OPTIONS]


def _provided_options(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    values = {name: getattr(args, name) for name in _option_names(function)}
    return {name: value for name, value in values.items() if value is not None}


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in INPUT_TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME in {list(INPUT_TABLES)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partdemand", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        subparsers, name: str, function: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="the folder of the stores to write"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for option in _option_names(function):
            command.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
        return command

    jobs = {name: (job, []) for name, job in BATCH_JOBS.items()} | STREAMING_JOBS
    for name, (job, streaming_tables) in jobs.items():
        command = add_command(commands, name, job)
        command.set_defaults(job=job, streamed=streaming_tables)
        command.add_argument(
            "--table",
            action="append",
            default=[],
            type=_parse_table_location,
            metavar="NAME=PATH",
            help="read this table from elsewhere, such as another job's store",
        )
        if streaming_tables:
            command.add_argument(
                "--files-per-batch", type=int, help="limit the size of a batch"
            )

    report = commands.add_parser(
        "report", help="Run a ready-made query and store its result."
    )
    report.set_defaults(table=[])
    queries = report.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in discover_queries().items():
        add_command(queries, name, query)
    return parser
