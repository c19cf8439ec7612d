"""CLI for running the full batch pipeline, a single job from ``depotlens.plans``, or a streaming job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from depotlens.errors import DepotlensError
from depotlens.plans import (
    backtests,
    clustering,
    delivery,
    demand,
    economics,
    etl,
    geography,
    ingestion,
    network,
    quality,
    regions,
    storage,
)
from depotlens.session import build_session
from depotlens.shop import Shop, TimeFormats
from depotlens.sources import files
from depotlens.sources.documents import DocumentStore
from depotlens.sources.schemas import TABLES
from depotlens.sources.scratch import scratch_scope
from depotlens.sources.versions import VersionedStore
from depotlens.streaming import geography as arriving_places
from depotlens.streaming import orders as arriving_orders
from depotlens.streaming.runtime import Destination, read_table_stream

# Maps each streaming job name to its function and source tables.
STREAMS = {
    "clean_orders": (arriving_orders.keep_clean_orders, ["orders"]),
    "monthly_orders": (arriving_orders.keep_monthly_orders, ["orders"]),
    "delivery_by_state": (arriving_orders.keep_delivery_by_state, ["orders"]),
    "order_lines": (arriving_orders.keep_order_lines, ["orders", "order_items"]),
    "region_top_products": (arriving_orders.keep_region_top_products, ["order_items"]),
    "zip_centroids": (arriving_places.keep_zip_centroids, ["geolocation"]),
    "region_sizes": (arriving_places.keep_region_sizes, ["customers"]),
    "cluster_centres": (arriving_places.keep_cluster_centres, ["customers"]),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return built-in jobs by name: public functions in ``depotlens.plans`` that take ``spark`` and ``data_dir``."""
    planning_modules = (etl, clustering, regions, network, backtests)
    modules = (
        *planning_modules,
        geography,
        delivery,
        economics,
        demand,
        storage,
        ingestion,
        quality,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depotlens").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        options.execute(build_session(options.master), options)
    except DepotlensError as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = {
        name: files.child_path(options.input, f"{name}.csv") for name in TABLES
    } | dict(options.table)
    store_cls = VersionedStore if options.versioned else DocumentStore
    store = store_cls(spark, options.output, options.format, dict(options.option))
    formats = TimeFormats(options.time_format, options.indicator_date_format)
    read_options = {
        "infer_types": options.infer_types,
        "pad_short": options.pad_short,
        "formats": formats,
    }
    published_counts = etl.run_etl(
        spark, paths, store, options.clusters, **read_options
    )
    for collection, n_documents in published_counts.items():
        print(f"{collection:22}{n_documents:>14,}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    with scratch_scope(spark) as scope:
        result_df = discover_jobs()[options.name](
            spark,
            options.data,
            **{name: _parse_value(text) for name, text in options.set},
        )
        if options.output:
            result_df.write.save(options.output, options.format)
        else:
            result_df.show(options.rows, truncate=60)
    for path in scope.kept:
        print(f"also written: {path}")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, tables = STREAMS[options.name]
    inputs = [
        read_table_stream(
            spark, name, files.child_path(options.inbox, name), options.files_per_batch
        )
        for name in tables
    ]
    if "shop" in inspect.signature(job).parameters:
        if not options.data:
            raise DepotlensError(f"{options.name} needs --data for its static tables")
        inputs.append(Shop.from_parquet(spark, options.data))
    job_kwargs = {name: _parse_value(text) for name, text in options.set}
    with scratch_scope(spark):
        job(
            *inputs,
            Destination(options.output, options.checkpoint, options.interval),
            **job_kwargs,
        ).awaitTermination()


def _parse_value(text: str) -> object:
    """Parse a JSON value such as a number, boolean or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="depotlens", description="Marketplace logistics analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or the Spark defaults name it",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log progress as well as warnings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    run = subparsers.add_parser(
        "run", help="clean and analyse seven CSV tables, and publish eight collections"
    )
    run.add_argument(
        "--input",
        required=True,
        help="the folder of orders.csv, customers.csv and so on",
    )
    run.add_argument(
        "--table",
        metavar="NAME=PATH",
        help="read one table from another path",
        **key_value_kwargs,
    )
    run.add_argument(
        "--infer-types",
        action="store_true",
        help="read undeclared numeric columns as numbers",
    )
    run.add_argument(
        "--pad-short",
        action="store_true",
        help="fill up records that lack their last fields with nulls",
    )
    pattern_kwargs = {"metavar": "PATTERN", "action": "append", "default": []}
    run.add_argument(
        "--time-format",
        help="a further Spark datetime pattern for order times",
        **pattern_kwargs,
    )
    run.add_argument(
        "--indicator-date-format",
        help="a pattern for indicator dates, on any day of a month",
        **pattern_kwargs,
    )
    run.add_argument(
        "--output",
        required=True,
        help="the folder of the collections, which are replaced",
    )
    run.add_argument(
        "--clusters", type=int, help="the number of clusters; automatic by default"
    )
    run.add_argument(
        "--format", default="json", help="the format of the collections (default: json)"
    )
    run.add_argument(
        "--option",
        metavar="NAME=VALUE",
        help="an option for the writer of that format",
        **key_value_kwargs,
    )
    run.add_argument(
        "--versioned",
        action="store_true",
        help="write a new version and switch all collections at once",
    )
    run.set_defaults(execute=_run)

    job = subparsers.add_parser(
        "job", help="run one job on a folder of raw Parquet tables"
    )
    job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="a name from the list command",
    )
    job.add_argument(
        "--data", required=True, help="the folder of raw_orders.parquet and so on"
    )
    job.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a further argument of the job's function",
        **key_value_kwargs,
    )
    job.add_argument(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )
    job.add_argument(
        "--format",
        default="parquet",
        help="the format of that folder (default: parquet)",
    )
    job.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    job.set_defaults(execute=_run_job)

    stream = subparsers.add_parser(
        "stream", help="keep a result current as Parquet files arrive"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder with a subfolder per arriving table"
    )
    stream.add_argument(
        "--data", help="the folder of the static raw tables, for jobs that need them"
    )
    stream.add_argument("--output", required=True, help="the folder of the result")
    stream.add_argument(
        "--checkpoint", required=True, help="the folder of the job's progress and state"
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without one, the job catches up and stops",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that one batch takes from a table",
    )
    stream.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a further argument of the job's function",
        **key_value_kwargs,
    )
    stream.set_defaults(execute=_run_stream)

    subparsers.add_parser("list", help="list the jobs")
    return parser
