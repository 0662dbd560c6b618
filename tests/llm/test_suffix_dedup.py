import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starshelf.llm import suffix_dedup
from starshelf.llm.suffix_dedup import (
    remove_repeats,
    repeated_passages,
    deduplicate_substrings,
)
from starshelf.llm.suffix_sort import HASH_BASE, sort_suffixes
from starshelf.session import settings as session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, get_sample_data_dir


def deduplicate_brute_force(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = list(zip(boundaries[::2], boundaries[1::2])), retained_bytes
    return results


def found(df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    }


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1, 0], ids=["good hash", "sums collide", "all collide"]
)
@given(text=st.text("ab", min_size=1, max_size=90), group_size=st.integers(1, 90))
@settings(deadline=None)
def test_sorts_suffixes_regardless_of_hash_collisions(base, text, group_size):
    starts = np.arange(len(text))
    data = np.frombuffer(text.encode(), np.uint8)
    order, lcp = sort_suffixes(
        data, starts, len(text) - starts, starts // group_size, base
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: (start // group_size, text[start:])
    )
    for rank, start in enumerate(order):
        expected_lcp = len(commonprefix([text[start:], text[order[rank - 1] :]]))
        assert lcp[rank] == (expected_lcp if rank % group_size else -1)


@pytest.mark.parametrize("window, crowded", [(12, 1_000), (14, 3), (2, 5)])
def test_highly_repetitive_texts_match_brute_force(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED_CONTEXTS", crowded)
    rng = random.Random(window)
    texts = {
        n * 7 - 90: "".join(rng.choices("aab", k=rng.randint(0, 90))) for n in range(80)
    }
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        deduplicated_df = remove_repeats(documents(spark, texts.items()), window)
        assert found(deduplicated_df) == deduplicate_brute_force(texts, window)


def test_edge_case_long_and_overlapping_texts_match_brute_force(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[50_000:90_000] + passage,
        "ab" * 400,
        passage,
        passage,
    ]
    texts += [
        generate_text(n, 30) + passage[n : n + 90 + n] + generate_text(-n - 99, 9)
        for n in range(2, 40)
    ]
    texts = dict(enumerate(texts))
    deduplicated_df = remove_repeats(
        with_conflicting_columns(documents(spark, texts.items()))
    )
    assert found(deduplicated_df) == deduplicate_brute_force(texts, 100)
    assert deduplicated_df.select("id", "twin", "`a.b`").distinct().collect() == [
        ("extra",) * 3
    ]


def test_null_ids_sort_last_and_identical_rows_keep_their_text(spark):
    text = generate_text(0, 40)
    deduplicated_df = remove_repeats(
        documents(spark, [(None, text), (5, text), (5, text), (6, text)])
    )
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (None, b""),
        *[(5, text.encode())] * 2,
        (6, b""),
    ]


def test_preserves_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(0, 40)
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, passage), (4, None), (5, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "©è"),
        (4, None),
        (5, ""),
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_corpus_report_matches_brute_force(spark):
    sample_dir = get_sample_data_dir("sf0.001")
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    expected = []
    for doc_id, (spans, retained_bytes) in deduplicate_brute_force(texts, 100).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert collect_sorted(repeated_passages(spark, sample_dir)) == expected
