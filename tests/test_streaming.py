"""Streaming job tests. Each job fails before committing a batch and replays it on restart."""

from datetime import date
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starshelf import schemas
from starshelf.plans.rating_loads import load_rating_files
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse
from starshelf.streaming.activity import DailyDistribution, UserSessions
from starshelf.streaming.intake import EventLog, LoadCounters
from starshelf.streaming.job import read_file_stream
from starshelf.streaming.leaders import LiveRanking, TrendingBooks
from starshelf.streaming.upserts import BooksUpsert, RatingsUpsert
from tests.awkward_data import at
from tests.support import make_arrow_table, make_csv_input, make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("eager_folds")


@pytest.fixture
def books(spark):
    return make_df(spark, [(901, 1), (902, 1), (903, 2), (904, None)], schemas.BOOKS)


@pytest.fixture
def deliver(spark, tmp_path):
    """Land rows as one batch, fail between its write and commit, and return the restarted job."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    file_numbers = count()

    def land_and_run(make_job, rows, schema=schemas.RATING_DELIVERIES):
        pq.write_table(
            make_arrow_table(rows, schema),
            landing_dir / f"{next(file_numbers)}.parquet",
        )
        failing_job = make_job(spark, str(tmp_path / "job"))
        original_store = failing_job.store

        def store_and_fail(batch, batch_id):
            original_store(batch, batch_id)
            raise InterruptedError("stopped before the commit")

        failing_job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            failing_job.catch_up(read_file_stream(spark, str(landing_dir), schema))
        restarted_job = make_job(spark, str(tmp_path / "job"))
        restarted_job.catch_up(read_file_stream(spark, str(landing_dir), schema))
        return restarted_job

    return land_and_run


def test_ratings_upsert_does_not_depend_on_arrival_order(spark, deliver):
    def make_job(spark, path):
        facts = make_df(spark, [(1, 1, 5), (9, 9, 3)], schemas.FACT_RATING)
        return RatingsUpsert(Warehouse(spark, path, facts=facts))

    first_run = deliver(
        make_job, [(1, 1, 2, 2), (2, 1, 4, 2), (2, 1, 6, 3), (None, 1, 1, 3)]
    )
    assert collect_sorted(first_run.read()) == [(1, 1, 2), (2, 1, 4), (9, 9, 3)]
    deliver(make_job, [(1, 1, 4, 1), (2, 1, 3, 2), (3, 1, 1, 1)])
    last_run = deliver(make_job, [(1, 1, 3, 2), (2, 1, 5, 1)])
    assert collect_sorted(last_run.read()) == [
        (1, 1, 3),
        (2, 1, 4),
        (3, 1, 1),
        (9, 9, 3),
    ]


def test_streams_and_batch_loads_share_one_fact_table(spark, deliver, tmp_path):
    def make_job(spark, path):
        return RatingsUpsert(Warehouse(spark, path))

    deliver(make_job, [(1, 1, 2, 1), (2, 1, 2, 1)])
    files = make_csv_input(spark, ["user_id,book_id,rating", "2,1,1", "3,1,1", "4,1,1"])
    load_rating_files(Warehouse(spark, str(tmp_path / "job")), files)
    deliver(make_job, [(3, 1, 5, 1)])
    facts = DataFolder(spark, str(tmp_path / "job")).facts
    assert collect_sorted(facts) == [(1, 1, 2), (2, 1, 1), (3, 1, 5), (4, 1, 1)]


def test_book_stream_rejects_files_per_batch_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="checked whole"):
        read_file_stream(
            spark, str(tmp_path), schemas.BOOK_DELIVERIES, files_per_batch=1
        )


def test_books_upsert_continues_after_rejected_delivery(books, deliver):
    def make_job(spark, path):
        return BooksUpsert(Warehouse(spark, path, books=books.filter("book_id = 901")))

    def make_rows(*values):
        return [dict(zip(["load_no", "book_id", "id", "title"], row)) for row in values]

    deliver(
        make_job,
        make_rows((1, 7, 70, "first"), (2, 8, 80), (2, 8, 80)),
        schemas.BOOK_DELIVERIES,
    )
    last_run = deliver(
        make_job,
        make_rows((3, 7, 71, "later"), (3, 901), (4, None)),
        schemas.BOOK_DELIVERIES,
    )
    assert collect_sorted(last_run.read(), "book_id", "source_book_id", "title") == [
        (7, 71, "first"),
        (901, None, None),
    ]
    assert collect_sorted(last_run.refused(), "load_no", "status") == [
        (2, "bad_key"),
        (4, "bad_key"),
    ]


def test_load_counters_accumulate_across_batches(books, deliver):
    make_job = partial(LoadCounters, books=books)
    deliver(make_job, [(1, 1, 5, 1), (1, 1, 5, 1), (1, None, 9, 1), (1, 901, 3, 2)])
    last_run = deliver(make_job, [(1, 7, 0, 1), (1, 7, 4, 1)])
    assert collect_sorted(last_run.read()) == [(1, 5, 1, 1, 3, 1), (2, 1, 0, 0, 1, 1)]


def test_event_log_deduplicates_regardless_of_lateness(deliver):
    deliver(EventLog, [(1, 1, 5, 1, at()), (1, 1, 5, 1, at()), (1, 1, 5, 1, None)])
    deliver(EventLog, [(1, 1, 5, 2, at(days=900))])
    last_run = deliver(EventLog, [(1, 1, 5, 3, at()), (1, 1, 4, 3, at())])
    assert collect_sorted(last_run.read()) == [
        (1, 1, 4, at()),
        (1, 1, 5, at()),
        (1, 1, 5, at(days=900)),
    ]


def test_state_store_is_on_disk_and_session_conf_is_unchanged(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    make_df(spark, [(1, 1, 5, 1, at())], schemas.RATING_DELIVERIES).write.parquet(
        str(landing_dir)
    )
    original_conf = spark.conf.getAll
    stream_df = read_file_stream(spark, str(landing_dir), schemas.RATING_DELIVERIES)
    EventLog(spark, str(tmp_path / "job")).catch_up(stream_df, partitions=2)
    assert len(list(tmp_path.glob("job/checkpoint/state/0/*/*.changelog"))) == 2
    assert spark.conf.getAll == original_conf


def test_live_ranking_upserts_ratings_and_publishes_after_each_batch(books, deliver):
    make_job = partial(LiveRanking, books=books)
    columns = ["book_id", "ratings_count", "fact_avg_rating"]
    first_run = deliver(make_job, [(1, 2, 5, 2), (1, 2, 4, 2), (2, 2, 3, 2)])
    assert collect_sorted(first_run.read(), *columns) == [(903, 2, 4)]
    last_run = deliver(
        make_job,
        [(1, 2, 1, 3), (2, 2, 5, 1), (2, 2, 3, 2), (1, 1, 5, 1), (1, 77, 5, 1)],
    )
    assert collect_sorted(last_run.read(), *columns) == [
        (901, 1, 5),
        (902, 1, 5),
        (903, 2, 2),
    ]


def test_lateness_is_measured_against_earlier_deliveries_only(deliver):
    deliver(DailyDistribution, [(1, 1, 5, 1, at()), (1, 1, 5, 1, at(60, days=7))])
    at_watermark = (2, 1, 5, 2, at(60))
    behind_watermark = (3, 1, 5, 2, at(59))
    invalid = (5, 1, 9, 2, at(days=99))
    late_within_batch = (4, 1, 4, 3, at(61))
    rows = [
        at_watermark,
        behind_watermark,
        invalid,
        (1, 1, 5, 2, at(70, days=7)),
        late_within_batch,
    ]
    last_run = deliver(DailyDistribution, rows)
    assert collect_sorted(last_run.late_rows()) == [behind_watermark, late_within_batch]
    assert collect_sorted(last_run.read()) == [
        (date(2025, 3, 3), 4, 0, 1),
        (date(2025, 3, 3), 5, 2, 1),
        (date(2025, 3, 10), 5, 2, 0),
    ]


def test_rating_counts_in_seven_sliding_windows(books, deliver):
    make_job = partial(TrendingBooks, books=books, k=1)
    deliver(make_job, [(1, 2, 2, 2, at(days=6)), (1, 1, 3, 2, at(days=6))])
    last_run = deliver(make_job, [(1, 2, 5, 1, at(1439))])
    assert collect_sorted(
        last_run.read(), "period_start", "book_id", "ratings_count", "avg_rating"
    ) == [
        *[(at(days=day).date(), 903, 1, 5) for day in range(-6, 0)],
        (at().date(), 903, 2, 3.5),
        *[(at(days=day).date(), 901, 1, 3) for day in range(1, 7)],
    ]


def test_late_rating_merges_two_sessions(deliver):
    def make_ratings_at(*minutes):
        return [(1, 1, 2, 1, at(minute)) for minute in minutes]

    first_run = deliver(UserSessions, make_ratings_at(5, 5, 65, 95.001))
    assert first_run.read().count() == 3
    deliver(UserSessions, make_ratings_at(35))
    last_run = deliver(UserSessions, make_ratings_at(6, 64))
    assert collect_sorted(last_run.read()) == [
        (1, at(5), at(65), 6, 12),
        (1, at(95.001), at(95.001), 1, 2),
    ]
