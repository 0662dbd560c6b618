"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

A corpus has far fewer distinct words than total words, so each is tokenized only once. The most
frequent words are broadcast for a map-side join. Only rare words go through a shuffle join and
are then reordered by position; none of them can be a hot key.
"""

from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    sort_array,
    split,
    struct,
)
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from starshelf.llm.arrays import binary_array, lengths_to_offsets
from starshelf.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    read_table,
    sanitize_utf8,
)
from starshelf.llm.tasks import Batches, limit_batch_size, map_batches, text_bytes
from starshelf.llm.tokens import (
    ID_TYPE,
    WORD_BPE,
    load_tokenizer,
    broadcast_tokenizer,
    get_tokenizer_path,
)
from starshelf.sources.scratch import materialize, passing_storage

# These two limits bound the broadcast size, since a word has at most one token id per byte.
MAX_FREQUENT_WORDS = 1_000_000
MAX_FREQUENT_WORD_BYTES = 24

_WORDS_PER_CALL = 1_000
_ENCODED_BATCH_BYTES = 2 << 20
_DECODED_BATCH_IDS = 1 << 19


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Split on spaces and newlines; return each distinct ``word`` with its ``count`` and ``ids``."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _require_independent_words(Tokenizer.from_str(definition.value))
    words = explode(split(replace(sanitize_utf8(), lit("\n"), lit(" ")), " "))
    word_counts = docs.select(words.alias("word")).groupBy("word").count()
    encode_words = partial(_encode_words, definition=definition)
    return map_batches(
        word_counts, encode_words, "word string, count long, ids array<int>"
    )


def encode(
    docs: DataFrame, tokenizer_path: str, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and token ids, as an array (``ids``) and as bytes (``packed``).

    The ids match the ``tokenizers`` library without added special tokens. The tokenizer must
    drop whitespace. Null text is treated as empty and texts may have any length. Duplicate rows
    and rows with a null or duplicate ``doc_id`` are preserved. Other columns are ignored.
    """
    df, assemble_ids = _with_rare_ids(docs, tokenizer_path, max_frequent_words)
    return map_batches(df, assemble_ids, "doc_id long, ids array<int>, packed binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` array with ``decoded`` text, matching the library's ``decode``.

    Special tokens are kept. Null and unknown ids are skipped, and a null or empty array decodes to
    an empty string. The vocabulary is broadcast and ids are looked up within their arrays, which
    preserves their order and avoids exploding to one row per token.
    """
    ids = coalesce(col("ids").cast("array<int>"), array())
    df = encoded.drop("decoded").withColumn("ids", ids)
    schema = df.drop("ids").withColumn("decoded", lit("")).schema.toNullable()
    return map_batches(df, _make_decoder(encoded.sparkSession, tokenizer_path), schema)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` then ``decode``, using one Python worker per task instead of two."""
    df, assemble_ids = _with_rare_ids(docs, tokenizer_path, MAX_FREQUENT_WORDS)
    decode_ids = _make_decoder(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, packed binary, decoded string"
    return map_batches(df, lambda batches: decode_ids(assemble_ids(batches)), schema)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, get_tokenizer_path(WORD_BPE)).select(
        "doc_id",
        (length("packed") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _with_rare_ids(
    docs: DataFrame, tokenizer_path: str, max_frequent_words: int
) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Return texts joined to their rare-word ids, and a function that merges in frequent-word ids."""
    spark = docs.sparkSession
    texts = docs.select(
        *identity_columns(), col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )
    is_short = octet_length("word") <= MAX_FREQUENT_WORD_BYTES

    with passing_storage(spark) as persist_result:
        word_table = materialize(build_word_table(docs, tokenizer_path))
        is_frequent = is_short & (
            col("count")
            > _find_frequency_cutoff(word_table.filter(is_short), max_frequent_words)
        )
        frequent = (
            word_table.filter(is_frequent)
            .select("word", "ids")
            .toArrow()
            .combine_chunks()
        )
        frequent = spark.sparkContext.broadcast(frequent)
        rare_words = map_batches(
            texts.drop("doc_id"),
            partial(_extract_rare_words, frequent=frequent),
            "id long, twin long, position int, word string",
        )
        encoded_rare = materialize(
            rare_words.join(word_table.filter(~is_frequent), "word").drop(
                "word", "count"
            )
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids = persist_result(
            encoded_rare.repartition(*IDENTITY_COLUMNS)
            .groupBy(*IDENTITY_COLUMNS)
            .agg(ordered_ids.alias("rare"))
        )

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    # Text dominates the final shuffle, and zstd compresses it much better than Spark's own codec.
    compressed = texts.withColumns(
        {"size": octet_length("text"), "text": compress("text")}
    )
    joined = compressed.join(rare_ids, IDENTITY_COLUMNS, "left").drop(*IDENTITY_COLUMNS)
    return joined, partial(_assemble_token_ids, frequent=frequent)


def _make_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[Batches], Batches]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    vocabulary = tokenizer.get_vocab()
    columns = {
        "id": pa.array(vocabulary.values(), pa.int32()),
        "piece": list(vocabulary),
    }
    vocab_table = spark.sparkContext.broadcast(pa.record_batch(columns))
    return partial(_decode_batches, vocab_table, tokenizer.decoder)


def _require_independent_words(tokenizer: Tokenizer) -> None:
    tokenizer.no_padding()
    tokenizer.no_truncation()
    single_ids, repeated_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("a", " a \n a ")
    )
    if single_ids + single_ids != repeated_ids:
        raise ValueError("A word table needs a tokenizer that drops white space.")


def _find_frequency_cutoff(word_table: DataFrame, max_words: int) -> int:
    """Return the lowest count (at least 1) that no more than ``max_words`` words exceed."""
    # The unpartitioned window is small: a corpus of n words has under sqrt(2 n) distinct counts.
    histogram = word_table.groupBy("count").agg(count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(desc("count")))
    )
    return (
        cumulative.filter(col("words") > max_words).agg(F.max("count")).first()[0] or 1
    )


def _encode_words(batches: Batches, definition: Broadcast) -> Batches:
    tokenizer = load_tokenizer(definition.value)
    for batch in batches:
        ids = [
            encoding.ids
            for words in batched(batch["word"].to_pylist(), _WORDS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _lookup_frequent_words(
    texts: pa.Array, frequent: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words, text offsets, and each word's index in ``frequent`` (or -1)."""
    word_lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    words = word_lists.flatten()
    dict_encoded = words.dictionary_encode()
    # Build the hash table on the batch's distinct words, which are the smaller side.
    matches = (
        pc.index_in(frequent["word"], dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    row_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    row_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return (
        words,
        lengths_to_offsets(word_lists.value_lengths()),
        row_indices[dict_encoded.indices.to_numpy()],
    )


def _extract_rare_words(batches: Batches, frequent: Broadcast) -> Batches:
    for batch in limit_batch_size(batches, text_bytes):
        words, offsets, row_indices = _lookup_frequent_words(
            batch["text"], frequent.value
        )
        rare_indices = np.flatnonzero(row_indices < 0)
        text_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        rare_batch = batch.select(IDENTITY_COLUMNS).take(text_indices)
        rare_batch = rare_batch.append_column(
            "position", pa.array(rare_indices - offsets[text_indices], pa.int32())
        )
        yield rare_batch.append_column("word", words.take(rare_indices))


def _assemble_token_ids(batches: Batches, frequent: Broadcast) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in limit_batch_size(
        batches, lambda batch: batch["size"], _ENCODED_BATCH_BYTES
    ):
        texts = pa.array(map(decompress, batch["text"].to_pylist()), pa.string())
        _, offsets, row_indices = _lookup_frequent_words(texts, frequent.value)
        is_rare = row_indices < 0
        rare_ids = batch["rare"].flatten()
        frequent_ids = (
            frequent.value["ids"]
            .take(row_indices[~is_rare])
            .combine_chunks()
            .cast(rare_ids.type)
        )
        source_indices = (
            np.where(
                is_rare, len(frequent_ids) + np.cumsum(is_rare), np.cumsum(~is_rare)
            )
            - 1
        )
        ids_by_word = pa.concat_arrays([frequent_ids, rare_ids]).take(source_indices)

        ids = ids_by_word.flatten()
        id_offsets = lengths_to_offsets(ids_by_word.value_lengths())[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids),
                "packed": binary_array(ids.to_numpy().astype(ID_TYPE), id_offsets),
            }
        )


def _decode_batches(
    vocab_table: Broadcast, decoder: Decoder | None, batches: Batches
) -> Batches:
    for batch in limit_batch_size(
        batches, lambda batch: batch["ids"].value_lengths(), _DECODED_BATCH_IDS
    ):
        matches = pc.index_in(batch["ids"].flatten(), vocab_table.value["id"])
        offsets = lengths_to_offsets(batch["ids"].value_lengths())
        offsets -= np.searchsorted(np.flatnonzero(matches.is_null()), offsets)
        tokens = vocab_table.value["piece"].take(matches.drop_null())
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
        if decoder is None:
            texts = pc.binary_join(token_lists, " ")
        else:
            texts = pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())
        yield batch.append_column("decoded", texts).drop_columns("ids")
