import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starshelf.llm import minhash
from starshelf.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_documents,
)
from starshelf.llm.signatures import SimilarityRule
from starshelf.operators import skew
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import find_connected_components, collect_sorted, get_sample_data_dir


def deduplicate_brute_force(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = {
        node: min(component)
        for component in find_connected_components(edges)
        for node in component
    }
    return [
        (n, len(shingles[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in sorted(shingles)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimates_are_unbiased_and_pairs_at_the_threshold_are_candidates(bits):
    rule = SimilarityRule(shingle_words=1, bits=bits)
    texts = [
        make_numbered_words(n + shift, n + shift + 45)
        for n in range(0, 50_000, 50)
        for shift in (0, 5)
    ]
    signatures, bands = rule.sketch(rule.hashed_sets(pa.array(texts)))
    similarities = rule.estimate(signatures[::2], signatures[1::2])
    assert signatures[0].nbytes == 32 * bits
    assert similarities.mean() == pytest.approx(0.8, abs=0.005)
    assert rule.estimate(signatures[2:], signatures[:-2]).mean() == pytest.approx(
        0, abs=0.01
    )
    assert similarities.min() >= rule.least_estimate
    assert np.all((bands[::2] == bands[1::2]).any(axis=1))


def test_clusters_near_threshold_match_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_NODES", 8)
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 20)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    texts = [
        apply_random_edits(generate_text(n % 2, 100), n % 9, n) for n in range(150)
    ]
    texts += [make_numbered_words(4 * n, 4 * n + 41) for n in range(30)]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, texts.items()), SimilarityRule(shingle_words=2)
    )
    assert collect_sorted(result_df) == deduplicate_brute_force(texts, 2)


def test_large_cluster_pivot_is_salted_across_join_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 50)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    original_split = skew.KeySummary.split
    max_rows_per_key = {}

    def split_spy(summary, large_df):
        salted_df = original_split(summary, large_df)
        key = summary.join_keys[0]
        if key == "pivot" or "partners" in large_df.columns:
            row_counts = Counter(collect_sorted(salted_df, *summary.join_keys)).values()
            max_rows_per_key[key] = max([max_rows_per_key.get(key, 0), *row_counts])
        return salted_df

    monkeypatch.setattr(skew.KeySummary, "split", split_spy)
    text = generate_text(0, 300)
    result_df = find_near_duplicates(
        documents(spark, [(n, f"{text} w{n}") for n in range(300)])
    )
    assert collect_sorted(result_df, "doc_id", "component_id") == [
        (n, 0) for n in range(300)
    ]
    assert 0 < max_rows_per_key["pivot"] <= 50
    assert 0 < max_rows_per_key["node"] <= 50


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(0, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD\n",
        "É",
        "é",
        "a b",
        "a  B",
        "a b c",
        long_text,
    ]
    texts += [apply_random_edits(long_text, 500, 0)]
    texts += [
        make_numbered_words(0, 8),
        make_numbered_words(0, 9),
        make_numbered_words(20, 27),
        make_numbered_words(20, 28),
    ]
    texts = dict(enumerate(texts))
    docs = with_conflicting_columns(documents(spark, texts.items()))
    assert collect_sorted(find_near_duplicates(docs)) == deduplicate_brute_force(
        texts, 5
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(n, 200) for n in range(3))
    rows = [
        (None, a),
        (4, a),
        (4, a),
        (5, apply_random_edits(a, 1, 0)),
        (4, b),
        (None, c),
    ]
    rows += [(6, None), (7, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, c),
        *sorted([(4, a), (4, b)]),
        *rows[-2:],
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark):
    sample_dir = get_sample_data_dir("sf0.001")
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert collect_sorted(
        near_duplicate_documents(spark, sample_dir)
    ) == deduplicate_brute_force(texts, 2)
