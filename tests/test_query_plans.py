"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from starshelf.jobs import JOB_GROUPS, JOBS
from starshelf.operators import skew
from starshelf.operators.bipartite import rating_graph
from starshelf.operators.totals import compute_book_totals, join_book_totals
from starshelf.session import settings
from starshelf.sources.tables import DataFolder
from tests.support import get_physical_plan, get_sample_data_dir


def get_job_plan(spark, job_name):
    return get_physical_plan(JOBS[job_name](spark, get_sample_data_dir("sf0.001")))


def steps(plan):
    """Return the plan's operator names, from the first scan to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", [job.__name__ for job in JOB_GROUPS["Reports"]])
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, name):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop", get_job_plan(spark, name)
    )


def test_main_ranking_aggregates_before_join_and_avoids_global_sort(spark):
    plan = get_job_plan(spark, "fact_bayesian_top")
    assert steps(plan).count("Exchange") == 1
    assert steps(plan).index("HashAggregate") < steps(plan).index("BroadcastHashJoin")
    assert "TakeOrderedAndProject" in steps(plan)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<book_id:bigint,rating:smallint>",
        "struct<book_id:bigint,source_book_id:bigint,authors:string,title:string>",
    }


def test_filters_are_pushed_down_to_scan(spark):
    assert "GreaterThanOrEqual(ratings_count,5000)" in get_job_plan(spark, "top_rated")


@pytest.mark.parametrize(
    "name", ["top_books_per_language", "bayesian_prior_sweep", "similar_books"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert "WindowGroupLimit Exchange" in " ".join(steps(get_job_plan(spark, name)))


def test_csv_records_are_parsed_without_a_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in steps(get_job_plan(spark, "read_ratings_csv"))


def test_csv_layouts_are_not_broadcast_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastExchange" not in steps(get_job_plan(spark, "read_ratings_csv"))


def test_graph_iteration_does_not_shuffle_ratings(spark):
    with rating_graph(DataFolder(spark, get_sample_data_dir("sf0.001")).facts) as graph:
        messages_df = graph.send("book_id", graph.nodes("book_id"), col("degree"))
        messages_df.collect()
        final_plan = get_physical_plan(messages_df).partition("== Final Plan ==")[2]
    assert (
        "Exchange"
        not in final_plan.partition("Join")[2].partition("InMemoryTableScan")[0]
    )


def test_skewed_source_id_triggers_aqe_skew_join(spark):
    source_id = when(col("id") % 2 == 0, 1).otherwise(col("id")).alias("source_book_id")
    books_df = spark.range(100_000, numPartitions=8).select(
        col("id").alias("book_id"), source_id
    )
    facts_df = spark.range(1000).select(
        (col("id") % 99).alias("book_id"), lit(3).alias("rating")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_book_totals(books_df, compute_book_totals(facts_df))
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
