import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starshelf.llm.mixture import Mixture, SourceShare
from starshelf.llm.packing import assemble_sequences, pack, packed_sequences
from starshelf.llm.tokens import BYTE_BPE, ID_TYPE, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted, get_sample_data_dir


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def count_tokens_by_source(segments, sequence_length) -> list[Counter]:
    """Count tokens by source per sequence, asserting no gaps and that all but the last are full."""
    sequences = defaultdict(Counter)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequences[segment.sequence_id].total()
        sequences[segment.sequence_id][segment.source] += segment.length
    mixtures = [sequences[sequence_id] for sequence_id in range(len(sequences))]
    assert all(mixture.total() == sequence_length for mixture in mixtures[:-1])
    assert 0 < mixtures[-1].total() <= sequence_length
    return mixtures


@given(
    queues=st.lists(
        st.tuples(st.integers(0, 200), st.floats(0.01, 9)), min_size=1, max_size=6
    ),
    window=st.integers(1, 20),
    windows_before=st.integers(0, 30),
)
def test_resuming_at_any_window_preserves_deficits(queues, window, windows_before):
    sizes, weights = zip(*queues)
    mixture = Mixture(sizes, weights)
    resume_offset = window * windows_before
    end = 10**6
    before = list(mixture.turns(0, resume_offset, window))
    after = list(mixture.turns(resume_offset, end, window))
    assert before + after == list(mixture.turns(0, end, window))
    served_tokens = [
        sum(tokens for q, tokens in before if q == queue) for queue in range(len(sizes))
    ]
    assert mixture.served(resume_offset) == served_tokens
    assert mixture.served(end) == list(sizes)


def test_fractional_share_is_scheduled_when_deficit_reaches_one_token():
    schedule = Mixture([3, 33], [1, 11]).turns(0, 24, window=4)
    assert list(schedule) == [(1, 4), (1, 4), (0, 1), (1, 3)] * 2


def test_packs_each_token_once_and_respects_source_weights(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 8_000),
        *(generate_text(n, 100) for n in range(60)),
    ]
    rows = [
        (n, text, "en", ["web", "books", "code", None][n % 4])
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack(
        docs, get_tokenizer_path(BYTE_BPE), 40, weights={"web": 5, "books": 2}
    )
    segments = packed_df.collect()

    unpacked_ids = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(unpacked_ids[segment.doc_id])
        unpacked_ids[segment.doc_id] += np.frombuffer(segment.ids, ID_TYPE).tolist()
    assert unpacked_ids == {n: ids_of(text) for n, text in enumerate(texts)}
    assert all(
        segment.doc_tokens == len(unpacked_ids[segment.doc_id]) for segment in segments
    )
    web_mixtures = [
        mixture for mixture in count_tokens_by_source(segments, 40) if mixture["web"]
    ]
    assert {(mixture["web"], mixture["books"]) for mixture in web_mixtures[:-1]} == {
        (25, 10)
    }

    stream = b"".join(
        s.ids for s in sorted(segments, key=lambda s: (s.sequence_id, s.offset))
    )
    sequences = collect_sorted(assemble_sequences(packed_df, 40), "sequence_id", "ids")
    assert b"".join(ids for _, ids in sequences) == stream.ljust(
        160 * len(sequences), b"\0"
    )


@given(sizes=st.lists(st.integers(1, 10**13), min_size=1, max_size=16), data=st.data())
def test_each_token_of_a_shared_queue_belongs_to_one_source(sizes, data):
    def get_subtree_sizes(rank: int) -> list[int]:
        return [
            sum(sizes[rank >> level << level :][: 1 << level]) for level in range(5)
        ]

    shares = [SourceShare(rank, get_subtree_sizes(rank)) for rank in range(len(sizes))]
    position = data.draw(st.integers(0, sum(sizes) - 1))
    assert sum(share.served(position) for share in shares) == position
    (owner,) = (
        share
        for share in shares
        if share.served(position + 1) != share.served(position)
    )
    assert owner.place(owner.served(position)) == position


@pytest.mark.parametrize(
    "length, weights", [(2048, None), (50, None), (50, {"long": 1})]
)
def test_preserves_proportions_across_hundreds_of_sources(
    spark, ids_of, length, weights
):
    rows = [
        (n, generate_text(n, 5 + n % 20), "en", f"site {n // 2}") for n in range(600)
    ]
    rows += [
        (600, generate_text(600, 4_000), "en", "long"),
        (601, generate_text(601, 50), "en", None),
    ]
    segments = pack(
        documents(spark, rows), get_tokenizer_path(BYTE_BPE), length, weights=weights
    )
    segments = sorted(
        segments.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    expected = defaultdict(list)
    unpacked_ids = defaultdict(list)
    for _, text, _, source in rows:
        expected[source] += ids_of(text)
    for segment in segments:
        unpacked_ids[segment.source] += np.frombuffer(segment.ids, ID_TYPE).tolist()
    assert unpacked_ids == expected

    unweighted_sources = [
        source for source in expected if source not in (weights or {})
    ]
    mixtures = count_tokens_by_source(segments, length)
    token_counts = np.array(
        [[mixture[source] for source in unweighted_sources] for mixture in mixtures]
    )
    deviation = (
        token_counts
        - np.outer(token_counts.sum(1), token_counts.sum(0)) / token_counts.sum()
    )
    assert (
        np.abs(deviation[:, [source != "long" for source in unweighted_sources]]).max()
        < 3
    )
    tree_depth = len(expected).bit_length()
    assert (
        np.abs(deviation).max() < tree_depth
        and np.abs(deviation.cumsum(0)).max() < tree_depth
    )


def test_duplicate_rows_and_null_ids_are_packed_in_order(spark):
    rows = [(None, "c"), (2, "b"), (2, "b"), (1, None)]
    packed_df = pack(documents(spark, rows), get_tokenizer_path(BYTE_BPE))
    expected = [(0, 1, 1), (1, 2, 2), (3, 2, 2), (5, None, 2)]
    assert collect_sorted(packed_df, "offset", "doc_id", "length") == expected


def test_empty_table(spark):
    assert pack(documents(spark, []), get_tokenizer_path(BYTE_BPE)).count() == 0


def test_sample_sequences_match_corpus_source_proportions(spark, ids_of):
    sample_dir = get_sample_data_dir("sf0.001")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    token_ids = {doc.doc_id: np.array(ids_of(doc.text), ID_TYPE) for doc in docs}
    segments = packed_sequences(spark, sample_dir).collect()
    assert all(
        s.ids_crc32 == zlib.crc32(token_ids[s.doc_id][s.start :][: s.length])
        for s in segments
    )

    mixtures = count_tokens_by_source(segments, 2048)
    corpus_counts = sum(mixtures, Counter())
    assert corpus_counts.total() == sum(map(len, token_ids.values()))
    for mixture in mixtures[:-1]:
        assert all(
            abs(mixture[s] - 2048 * corpus_counts[s] / corpus_counts.total()) < 3
            for s in corpus_counts
        )
