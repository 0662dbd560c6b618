import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starshelf.llm.tokens import BYTE_BPE, ID_TYPE, WORD_BPE, get_tokenizer_path
from starshelf.llm.word_bpe import bpe_round_trip, decode, encode, build_word_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted, sort_rows

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 20_000),
            generate_text(2, 50),
            generate_text(2, 50),
        ]
    ),
    *[
        (None, "no id at all"),
        (3, "another text, same id"),
        (99, "Twice"),
        (99, "Twice"),
    ],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE))


@pytest.mark.parametrize("frequent_words", [0, 20])
def test_token_ids_match_reference_regardless_of_broadcast_words(
    spark, library, frequent_words
):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    encoded_df = encode(docs_df, get_tokenizer_path(WORD_BPE), frequent_words)
    assert collect_sorted(encoded_df, "doc_id", "ids") == sort_rows(
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    )


def test_word_table_has_one_row_per_distinct_word(spark, library):
    words_df = build_word_table(
        documents(spark, [(1, "to be\nto"), (2, "to")]), get_tokenizer_path(WORD_BPE)
    )
    ids = {word: library.encode(word).ids for word in ("be", "to")}
    assert collect_sorted(words_df) == [("be", 1, ids["be"]), ("to", 3, ids["to"])]


def test_decode_uses_tokenizer_decoder_and_skips_unknown_ids(spark):
    path = get_tokenizer_path(BYTE_BPE)
    text = "Grüße 😀<|endoftext|>"
    ids = Tokenizer.from_file(path).encode(text).ids
    rows = [(1, ids), (2, []), (3, None), (4, [None, 10**6, *ids]), (4, [None])]
    decoded_df = decode(make_df(spark, rows, "id long, ids array<int>"), path)
    assert collect_sorted(decoded_df) == [
        (1, text),
        (2, ""),
        (3, ""),
        (4, ""),
        (4, text),
    ]


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        build_word_table(documents(spark, []), get_tokenizer_path(BYTE_BPE))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_round_trip_digests(spark, tmp_path, library, rows):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, ID_TYPE),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text in rows)
    assert collect_sorted(bpe_round_trip(spark, str(tmp_path))) == expected
