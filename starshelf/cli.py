"""Load, check and report on a book-ratings warehouse.

Loading commands exit with status 1 if a delivery was refused; the others were still merged.
"""

import atexit
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starshelf import schemas
from starshelf.functions.scores import score_sort_order
from starshelf.jobs import JOB_GROUPS, JOBS
from starshelf.plans import book_loads, rating_loads, runs
from starshelf.plans.deliveries import MERGED, LoadReport
from starshelf.reports.dashboard import export_panels
from starshelf.reports.flat import export_flat
from starshelf.sources.csv_files import (
    read_csv_head,
    read_multi_line_csv,
    read_single_line_csv,
)
from starshelf.sources.csv_records import CsvInput
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import NAMESPACE, Warehouse
from starshelf.streaming.activity import DailyDistribution, UserSessions
from starshelf.streaming.intake import EventLog, LoadCounters
from starshelf.streaming.job import StreamJob, read_file_stream
from starshelf.streaming.leaders import LiveRanking, TrendingBooks
from starshelf.streaming.upserts import BooksUpsert, RatingsUpsert

STREAMS: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "books_upsert": lambda dwh, _: BooksUpsert(dwh),
    "ratings_upsert": lambda dwh, _: RatingsUpsert(dwh),
    "load_counters": lambda dwh, folder: LoadCounters(
        dwh.spark, folder, dwh.books.read()
    ),
    "dedupe_ratings": lambda dwh, folder: EventLog(dwh.spark, folder),
    "bayesian_top": lambda dwh, folder: LiveRanking(
        dwh.spark, folder, dwh.books.read()
    ),
    "trending_books": lambda dwh, folder: TrendingBooks(
        dwh.spark, folder, dwh.books.read()
    ),
    "daily_distribution": lambda dwh, folder: DailyDistribution(dwh.spark, folder),
    "user_sessions": lambda dwh, folder: UserSessions(dwh.spark, folder),
}


def list_jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for group, jobs in JOB_GROUPS.items():
        print(group)
        for job in jobs:
            print(f"  {job.__name__:<30}{job.__doc__}")


def run(args: Namespace) -> None:
    """Run a job over a warehouse or a data folder, and show or save its result."""
    result = JOBS[args.job](_get_spark_session(), args.data_dir)
    if args.output:
        result.write.format(args.format).options(header=True, escape='"').save(
            args.output
        )
    else:
        _show(result, args)


def create(args: Namespace) -> None:
    """Create the namespace and the tables that are missing."""
    _warehouse(args).create()


def load_books(args: Namespace) -> bool:
    """Load catalogue CSV files in the order of their names."""
    warehouse = _warehouse(args)
    if args.sample:
        head = read_csv_head(warehouse.spark, args.csv, args.sample)
        return book_loads.append_book_sample(warehouse, head, args.sample) != MERGED
    csv = read_multi_line_csv(warehouse.spark, args.csv)
    return _show_rejected_deliveries(
        book_loads.load_book_files(warehouse, csv), args, csv
    )


def load_ratings(args: Namespace) -> bool:
    """Load rating CSV files in the order of their names."""
    warehouse = _warehouse(args)
    if args.as_one:
        return _show_rejected_deliveries(
            rating_loads.load_rating_export(warehouse, args.csv), args
        )
    csv = read_single_line_csv(warehouse.spark, args.csv)
    return _show_rejected_deliveries(
        rating_loads.load_rating_files(warehouse, csv), args, csv
    )


def build(args: Namespace) -> bool:
    """Create a warehouse, load both kinds of CSV file, check it and rank the books."""
    warehouse = _warehouse(args)
    books = read_multi_line_csv(warehouse.spark, args.books_csv)
    ratings = read_single_line_csv(warehouse.spark, args.ratings_csv)
    return _show_run_result(runs.build(warehouse, books, ratings), args, books, ratings)


def refresh(args: Namespace) -> bool:
    """Merge the waiting typed deliveries of a data folder, check and rank anew."""
    warehouse = _warehouse(args)
    data = DataFolder(warehouse.spark, args.data_dir)
    return _show_run_result(
        runs.refresh(warehouse, data.book_deliveries, data.rating_deliveries), args
    )


def export(args: Namespace) -> None:
    """Export the dashboard's four panels to a folder."""
    warehouse = _warehouse(args)
    _show(
        export_panels(warehouse.facts.read(), warehouse.books.read(), args.folder), args
    )


def export_ratings(args: Namespace) -> None:
    """Export all ratings with their books' details as one flat table."""
    export_flat(_get_spark_session(), args.warehouse, args.folder)


def index(args: Namespace) -> None:
    """Keep the facts by book and by user as well, from now on."""
    _warehouse(args).create_indexes()


def lookup(args: Namespace) -> None:
    """Show the ratings of some books or users without reading all facts."""
    _show(_warehouse(args).lookup(args.key, args.ids), args)


def list_superseded(args: Namespace) -> None:
    """List the folders of old table versions, which a retention job may remove."""
    for folder in _warehouse(args).superseded_folders():
        print(folder)


def stream(args: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    warehouse = _warehouse(args)
    job = STREAMS[args.stream](warehouse, f"{warehouse.location}/streams/{args.stream}")
    schema = (
        schemas.BOOK_DELIVERIES
        if isinstance(job, BooksUpsert)
        else schemas.RATING_DELIVERIES
    )
    arrivals = read_file_stream(
        warehouse.spark, args.folder, schema, args.files_per_batch
    )
    if args.every:
        job.start(
            arrivals, args.partitions, processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(arrivals, args.partitions)
        _show(job.read(), args)


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    root = ArgumentParser(prog="starshelf", description=__doc__)
    root.add_argument(
        "--namespace", default=NAMESPACE, help="SQL namespace of the warehouse"
    )
    root.add_argument(
        "--rows", type=int, default=100, help="how many result rows to show"
    )
    commands = root.add_subparsers(required=True, metavar="command")
    choices = {"job": JOBS, "stream": STREAMS, "key": schemas.RATING_KEY}

    def command(handler: Callable, *positionals: str) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for positional in positionals:
            added.add_argument(
                positional, choices=choices.get(positional), metavar=positional
            )
        added.set_defaults(handler=handler)
        return added

    command(list_jobs)
    running = command(run, "job", "data_dir")
    running.add_argument("--output", help="a new folder to write the whole result to")
    running.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    command(create, "warehouse")
    books = command(load_books, "warehouse", "csv")
    books.add_argument(
        "--sample", type=int, help="only append this many records, as a trial"
    )
    ratings = command(load_ratings, "warehouse", "csv")
    ratings.add_argument(
        "--as-one", action="store_true", help="treat all files as one delivery"
    )
    command(build, "warehouse", "books_csv", "ratings_csv")
    command(refresh, "warehouse", "data_dir")
    command(export, "warehouse", "folder")
    command(export_ratings, "warehouse", "folder")
    command(index, "warehouse")
    command(lookup, "warehouse", "key").add_argument("ids", type=int, nargs="+")
    command(list_superseded, "warehouse")
    streaming = command(stream, "stream", "warehouse", "folder")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    streaming.add_argument("--files-per-batch", type=int, help="upper bound on a batch")
    streaming.add_argument(
        "--partitions", type=int, help="shuffle and state partitions"
    )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starshelf").setLevel(logging.INFO)
    refused = args.handler(args)
    return 1 if refused else 0


def _get_spark_session() -> SparkSession:
    spark = SparkSession.builder.appName("starshelf").getOrCreate()
    atexit.register(spark.stop)
    return spark


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse, args.namespace)


def _show_rejected_deliveries(
    report: LoadReport, args: Namespace, csv: CsvInput | None = None
) -> bool:
    """Show the refused deliveries, with their files if known, and return whether there are any."""
    if not report.counters["refused"]:
        return False
    refused = report.refused.select("load_no", "status")
    if csv:
        refused = refused.join(
            csv.paths.withColumnRenamed("file_id", "load_no"), "load_no"
        )
    refused.orderBy("load_no").show(args.rows, truncate=False)
    return True


def _show_run_result(
    result: runs.RunResult,
    args: Namespace,
    books: CsvInput | None = None,
    ratings: CsvInput | None = None,
) -> bool:
    refused_books = _show_rejected_deliveries(result.book_load, args, books)
    refused_ratings = _show_rejected_deliveries(result.rating_load, args, ratings)
    _show(result.book_checks, args)
    _show(result.fact_checks.orderBy("check_name", "item"), args)
    _show(result.ranking.orderBy(*score_sort_order()), args)
    return refused_books or refused_ratings


def _show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.rows, truncate=60)
