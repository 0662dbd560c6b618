"""Load tokenizers on executors and batch-encode texts with byte-level BPE.

Operators return token ids as binary values of packed little-endian unsigned 32-bit integers,
which can be read with ``numpy.frombuffer(value, ID_TYPE)``.
"""

import json
import os
import re
from functools import cache, lru_cache
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starshelf.llm.arrays import binary_array, flat_values, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

MAX_CACHED_WORDS = 2_000_000
MAX_CACHED_WORD_BYTES = 24
_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded to avoid CPU contention."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def smallest_id_type(definition: str, end_id: int) -> np.dtype:
    """Return uint16 if every token id fits in it, otherwise uint32."""
    config = json.loads(definition)
    added_ids = (token["id"] for token in config["added_tokens"])
    max_id = max(end_id, *config["model"]["vocab"].values(), *added_ids)
    return np.dtype("<u2") if max_id < 2**16 else ID_TYPE


@lru_cache(maxsize=1)
def byte_encoder(definition: str, id_type: np.dtype) -> "ByteEncoder":
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return ByteEncoder(definition, id_type)


class ByteEncoder:
    """Caching encoder that matches ``tokenizers`` output and calls it only for uncached words.

    Byte-level BPE always starts a new token at whitespace that follows a non-whitespace character,
    and at a comma or period that follows a letter. Texts are split into words at those boundaries.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        _require_plain_byte_level(json.loads(definition))
        self._tokenizer = load_tokenizer(definition)
        self._id_type = id_type
        self._known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        data, offsets = flat_values(texts)
        space_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        prev_bytes = data.take(space_indices - 2, mode="clip"), data.take(
            space_indices - 1, mode="clip"
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices[~_build_whitespace_end_table()[prev_bytes]]] = (
            is_boundary[offsets]
        ) = True
        punct_indices = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        prev_lower = data.take(punct_indices - 1, mode="clip") | 0x20
        is_boundary[
            punct_indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary)
        ids, word_offsets = flat_values(encoded.take(words.indices), self._id_type)
        id_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._known["word"], words)
        hits = matches.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(matches.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.record_batch({"word": words.take(misses)})
        new_entries = new_entries.append_column(
            "ids", self._encode_words(new_entries["word"])
        )
        if self._known.num_rows < MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_entries["word"]), MAX_CACHED_WORD_BYTES
            )
            self._known = pa.concat_batches(
                [self._known, new_entries.filter(is_cacheable)]
            )
        return pa.concat_arrays([cached_ids, new_entries["ids"]]).take(
            np.argsort(np.append(hits, misses))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Words with leading but no trailing whitespace tokenize independently when concatenated,
        # so joining them avoids most of the library's per-call overhead.
        texts = words.cast(pa.string()).to_pylist()
        can_concat = np.array(
            [text[0] in " \n" and not text[-1].isspace() for text in texts], bool
        )
        concatenated = map(
            "".join, batched(compress(texts, can_concat), _WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chain(concatenated, compress(texts, ~can_concat))
        )
        ids = np.fromiter(chain.from_iterable(encodings), self._id_type)
        order = np.argsort(~can_concat, kind="stable")
        word_offsets = lengths_to_offsets(pc.binary_length(words).take(order))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return binary_array(ids, id_offsets).take(np.argsort(order))


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or has_cross_word_tokens
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "A byte-level BPE without normalizer or prefix space is needed."
        )


@cache
def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x10000))):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table
