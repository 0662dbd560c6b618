import random
from math import inf, nan

import pytest
from pyspark.errors import PythonException

from starshelf.llm import search
from starshelf.llm.search import nearest_vectors, quantize, top_k
from starshelf.llm.search_sql import NEAREST_VECTORS_SQL
from tests.llm.support import run_sql_on_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted, get_sample_data_dir

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_edge_case_vectors() -> list[tuple]:
    rng = random.Random(0)
    values = [0.0, 0.0, 0.0, 0.5, -0.5, -0.0001, 3.3]
    rows = [(20 * n, rng.choices(values, k=rng.randint(3, 6))) for n in range(-20, 60)]
    invalid_vectors = [None, [1.0, None], [nan], [inf, 1.0], [-inf]]
    rows += [
        (5_000 + 100 * n, vector)
        for n, vector in enumerate([*invalid_vectors, [], [0.0]])
    ]
    return [*rows, rows[1], (None, [9.0])]


@pytest.mark.parametrize("count", [None, 3, 1, 0])
def test_sparse_tied_and_invalid_vectors_match_sql_with_small_blocks(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", 100)
    monkeypatch.setattr(search, "BLOCK_TERMS", 30)
    embeddings = make_df(spark, make_edge_case_vectors()[:count], EMBEDDINGS_SCHEMA)
    with_conflicting_columns(embeddings).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_sql_on_rows(NEAREST_VECTORS_SQL, "embeddings", embeddings)
    assert collect_sorted(nearest_vectors(spark, str(tmp_path))) == expected


def test_top_k_with_duplicate_query_matches_known_values(spark):
    rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (3, [1.0]),
        (2, [0.5, -1.0]),
        (1, [0.0, 0.6]),
    ]
    vectors = quantize(make_df(spark, rows, EMBEDDINGS_SCHEMA), scale=2)
    top_k_df = top_k(vectors.filter("vec_id = 0"), vectors, k=3)
    assert collect_sorted(top_k_df) == [(0, 1, 2, 4), (0, 2, 3, 4), (0, 3, 1, -1)]


def test_raises_on_score_overflow(spark):
    vectors = quantize(make_df(spark, [(0, [1e9]), (1, [1e9])], EMBEDDINGS_SCHEMA))
    with pytest.raises(PythonException, match="64 bits"):
        top_k(vectors, vectors).collect()


def test_sample_embeddings_match_sql(spark):
    sample_dir = get_sample_data_dir("sf0.001")
    embeddings = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    expected = run_sql_on_rows(NEAREST_VECTORS_SQL, "embeddings", embeddings)
    assert collect_sorted(nearest_vectors(spark, sample_dir)) == expected
