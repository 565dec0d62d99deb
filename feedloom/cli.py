"""Command-line interface. Writes results to stdout and request errors to stderr, both as JSON Lines."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from typing import Any, TextIO

from pyspark.sql import DataFrame

from feedloom.jobs.lookups import look_up_products, paginate_products
from feedloom.jobs.planning import summarise_shops
from feedloom.plans.single_request import InvalidRequest, Request
from feedloom.registry import discover_jobs
from feedloom.session import build_session
from feedloom.sinks.feeds import FEED_INDEX
from feedloom.sinks.store import Store
from feedloom.sources.tables import read_table
from feedloom.streaming import categories, lines, polls, prices, pulls
from feedloom.streaming.releases import start_feed_release
from feedloom.streaming.runner import read_input_stream

STREAMS = {
    "variant_staging": lines.VARIANT_STAGING,
    "ingest_monitor": lines.INGEST_MONITOR,
    "current_products": pulls.PRODUCT_STATES,
    "stock_changes": pulls.STOCK_CHANGES,
    "market_prices": prices.MARKET_PRICES,
    "export_status": polls.EXPORT_STATUS,
}
# Not in STREAMS because the job is built from a catalog at runtime.
CATEGORY_STREAM = "category_feed"
# Not in STREAMS because it also reads polls from a second input directory.
RELEASE_STREAM = "feed_release"

# Exit codes.
REFUSED, ABORTED = 2, 3


def _export(args: argparse.Namespace) -> int:
    spark = build_session(args.master)
    request = Request(
        spark, args.request or args.request_file.read_text("utf-8"), strict=args.strict
    )
    store = Store(spark, args.out)
    tables = request.admit(args.data, store, all_shops=args.all_shops)
    if request.wants_summary:
        _print_rows(summarise_shops(tables))
        return 0
    request.export(tables, store, apply_filters=args.apply_filters)
    aborts = request.aborts(store)
    _print_rows(
        _read_current_feeds(
            store,
            tables("shops").join(aborts, "shop_id", "left_anti").select("shop_id"),
        )
    )
    _print_rows(aborts, sys.stderr)
    return 0 if aborts.isEmpty() else ABORTED


def _run_job(args: argparse.Namespace) -> None:
    options = {
        name: getattr(args, name)
        for name in list(inspect.signature(args.job).parameters)[2:]
    }
    result = args.job(build_session(args.master), args.data, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        _print_rows(result.limit(args.preview))


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    job = (
        categories.category_feed_job(spark, args.data)
        if args.stream == CATEGORY_STREAM
        else STREAMS[args.stream]
    )
    store = Store(spark, args.out)
    query = job.start(
        store,
        args.incoming,
        files_per_batch=args.files_per_batch,
        interval=args.interval,
    )
    query.awaitTermination()


def _release(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    input_dirs = {"product_lines": args.incoming, "export_polls": args.polls}
    streams = [
        read_input_stream(spark, source, path, args.files_per_batch)
        for source, path in input_dirs.items()
    ]
    shops = read_table(spark, args.data, "shops")
    start_feed_release(
        Store(spark, args.out), *streams, shops, args.interval
    ).awaitTermination()


def _products(args: argparse.Namespace) -> None:
    store = Store(build_session(args.master), args.out)
    shop = store.spark.range(1).selectExpr(f"{args.shop}L AS shop_id")
    if args.ids:
        ids_expr = f"explode(array({', '.join(f'{product_id}L' for product_id in args.ids)})) AS product_id"
        products = look_up_products(store, shop.selectExpr("*", ids_expr))
    else:
        page_size_expr = (
            f"bigint({'NULL' if args.limit is None else args.limit}) AS page_size"
        )
        products = paginate_products(
            store, shop.selectExpr("*", f"{args.after}L AS after_id", page_size_expr)
        )
    _print_rows(products.orderBy("product_id"))


def _list_feeds(args: argparse.Namespace) -> None:
    _print_rows(_read_current_feeds(Store(build_session(args.master), args.out)))


def _read_current_feeds(store: Store, shops: DataFrame | None = None) -> DataFrame:
    return FEED_INDEX.read(store, shops).drop("header").orderBy("folder")


def _print_rows(df: DataFrame, file: TextIO | None = None) -> None:
    for row in df.toLocalIterator():
        print(
            json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str),
            file=file,
        )


def _add_job_subcommand(
    subparsers: Any, name: str, job: Callable[..., DataFrame]
) -> None:
    """Add a subcommand that exposes the job's keyword parameters as options."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--result", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--preview", type=int, default=20, help="rows to print if there is no --result"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "out_dir":
            parser.add_argument(
                "--out", dest="out_dir", required=True, help="folder to publish into"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif is_dataclass(default):
            parser.add_argument(
                flag,
                type=_json_override_parser(default),
                default=default,
                help="JSON of fields to change",
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _json_override_parser[T](default: T) -> Callable[[str], T]:
    return lambda text: replace(default, **json.loads(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedloom", description="Catalog exports to tables and feeds, on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True)

    export = commands.add_parser("export", help="serve one export request")
    export.set_defaults(command=_export)
    export.add_argument("--data", required=True, help="folder with the exports")
    export.add_argument("--out", required=True, help="folder to publish into")
    request_group = export.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--request", help="the request as JSON")
    request_group.add_argument(
        "--request-file",
        type=Path,
        help="a file with it, which keeps tokens off the command line",
    )
    export.add_argument(
        "--all-shops",
        action="store_true",
        help="serve every shop, not only the one that is named",
    )
    export.add_argument(
        "--apply-filters",
        action="store_true",
        help="the exports were made without product filters",
    )
    export.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing for a shop with a damaged file",
    )

    jobs = commands.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        _add_job_subcommand(jobs, name, job)

    follow = commands.add_parser(
        "follow", help="keep a table current while files arrive"
    )
    streams = follow.add_subparsers(required=True, dest="stream")
    for name in (*STREAMS, CATEGORY_STREAM, RELEASE_STREAM):
        stream = streams.add_parser(name)
        stream.set_defaults(command=_release if name == RELEASE_STREAM else _run_stream)
        stream.add_argument(
            "--incoming", required=True, help="folder in which Parquet files arrive"
        )
        stream.add_argument(
            "--out", required=True, help="folder for the tables and the checkpoint"
        )
        stream.add_argument("--files-per-batch", type=int, default=1000)
        stream.add_argument(
            "--interval",
            help='such as "5 minutes"; without it, stop once all files are read',
        )
        if name == CATEGORY_STREAM:
            stream.add_argument(
                "--data", required=True, help="folder with the product export"
            )
        if name == RELEASE_STREAM:
            stream.add_argument(
                "--polls",
                required=True,
                help="folder in which Parquet files of polls arrive",
            )
            stream.add_argument("--data", required=True, help="folder with the shops")

    products = commands.add_parser(
        "products", help="look up products, or a page of them, in a catalog_index"
    )
    products.set_defaults(command=_products)
    products.add_argument(
        "--out", required=True, help="folder that the index was published into"
    )
    products.add_argument("--shop", required=True, type=int, help="the shop's id")
    lookup_group = products.add_mutually_exclusive_group()
    lookup_group.add_argument("--ids", type=int, nargs="+", help="product ids")
    lookup_group.add_argument(
        "--after", type=int, default=0, help="the id after which the page starts"
    )
    products.add_argument("--limit", type=int, help="the size of the page")

    feeds = commands.add_parser(
        "feeds", help="list where each shop's current feed lies"
    )
    feeds.set_defaults(command=_list_feeds)
    feeds.add_argument("--out", required=True, help="folder that was published into")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args) or 0
    except InvalidRequest as error:
        print(
            json.dumps({"error_code": error.code, "message": str(error)}),
            file=sys.stderr,
        )
        return REFUSED
