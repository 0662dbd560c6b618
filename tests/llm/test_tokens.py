from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starshelf.llm.tokens import (
    BYTE_BPE,
    ID_TYPE,
    WORD_BPE,
    ByteEncoder,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS

FRAGMENTS = [*" \n\t\r \u0085 　\x1caé©ß1.,'", " ", "s", "the", "<|endoftext|>", "😀"]


@cache
def encoders() -> tuple[ByteEncoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(BYTE_BPE)).read_text()
    return ByteEncoder(tokenizer_json, ID_TYPE), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example([text or "" for text in EDGE_CASE_TEXTS])
@example(["", ""])
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoder, tokenizer = encoders()
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteEncoder(Path(get_tokenizer_path(WORD_BPE)).read_text(), ID_TYPE)
