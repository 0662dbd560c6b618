"""Pack documents into full training sequences that each hold the same mixture of sources.

Each source's documents form a token stream ordered by ``doc_id``. Deficit round-robin (see
``mixture``) fills every sequence from all *queues*: one per weighted source, plus one that all
other sources share through nested round-robins. Sequences are grouped into equal-sized *chunks*
(the ``stretch`` column). Tokens are shuffled to their chunk, which is packed by its own task.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from starshelf.llm.arrays import (
    binary_array,
    flat_values,
    lengths_to_offsets,
    run_start_mask,
)
from starshelf.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    read_table,
    sanitize_utf8,
)
from starshelf.llm.mixture import Mixture, SourceShare
from starshelf.llm.tasks import (
    Batches,
    limit_batch_size,
    map_batches,
    map_groups,
    text_bytes,
)
from starshelf.llm.tokens import (
    BYTE_BPE,
    ID_TYPE,
    byte_encoder,
    smallest_id_type,
    broadcast_tokenizer,
    get_tokenizer_path,
)
from starshelf.operators.ranking import number_rows
from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import materialize, materialize_measuring

SEQUENCE_TOKENS = 2048
END_ID = 1
SEQUENCES_PER_CHUNK = 128

_DOCUMENT_SCHEMA = "doc_id long, source string, doc_tokens long"
# Keep split batches small, since each token of a rare source may become its own slice.
_TOKENS_PER_SPLIT = 1 << 18


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
) -> DataFrame:
    """Split documents into pieces that fill ``length``-token sequences; the last may be partial.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` in that
    document, its ``length`` and ``ids``, and its ``sequence_id`` and ``offset`` in that sequence.

    ``weights`` are the target token proportions by source. All other sources, including null, share
    ``other_weight`` in proportion to their token counts, each with its own deficit regardless of
    cardinality. The default targets are therefore the corpus proportions, the only ones that can be
    maintained to the end. Null text is treated as empty and still gets ``end_id``. Text length is
    unbounded. Every row is packed, including duplicates, with null ids last. Other columns are
    ignored.
    """
    if length < 1 or min([other_weight, *(weights or {}).values()]) <= 0:
        raise ValueError("The length and all weights must be positive.")
    sources = list(weights or {})
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    id_type = smallest_id_type(definition.value, end_id)
    queued_docs, queue_sizes = _queues(
        docs, sources, partial(_encode, definition, id_type, end_id)
    )
    mixture = Mixture(
        queue_sizes, [other_weight, *weights.values()] if weights else queue_sizes
    )

    chunk_size = length * SEQUENCES_PER_CHUNK
    slices = map_batches(
        queued_docs,
        partial(_split_into_chunks, mixture, chunk_size, id_type),
        f"{_DOCUMENT_SCHEMA}, queue long, rank long, sizes array<long>, "
        "stretch long, position long, start long, ids binary",
    )
    return map_groups(
        slices,
        "stretch",
        partial(_pack_chunk, mixture, chunk_size, length, id_type),
        f"{_DOCUMENT_SCHEMA}, start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and ``ids`` padded to ``length``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(ordered_ids, lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(ids, length * ID_TYPE.itemsize, padding).alias("ids"),
    )


def summarize_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their CRC32 checksum."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of the corpus packed into 2,048-token sequences with default weights."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_pieces(pack(docs, get_tokenizer_path(BYTE_BPE)))


def _queues(docs: DataFrame, sources: list[str], encode) -> tuple[DataFrame, list[int]]:
    """Return encoded documents with their source share and ``position``, plus the queue sizes."""
    texts = docs.select(
        *identity_columns(),
        col("doc_id").cast("long"),
        col("source").cast("string"),
        sanitize_utf8().alias("text"),
    )
    ordered = texts.repartitionByRange(*IDENTITY_COLUMNS).sortWithinPartitions(
        *IDENTITY_COLUMNS
    )
    encoded = materialize(
        map_batches(
            ordered.withColumn("range", spark_partition_id()),
            encode,
            f"{_DOCUMENT_SCHEMA}, range int, position long, ids binary",
        )
    )
    # The source is nullable, so derive a non-null join key.
    keyed = encoded.withColumn("key", coalesce(concat(lit("="), "source"), lit("")))
    queue_index = array_position(lit(sources).cast("array<string>"), col("source"))
    totals = keyed.groupBy(
        "key", coalesce(queue_index, lit(0)).alias("queue"), "range"
    ).agg(F.sum("doc_tokens").alias("tokens"), count("*").alias("rows"))
    running_total = F.sum("tokens").over(Window.partitionBy("key").orderBy("range"))
    totals = materialize(totals.withColumn("before", running_total - col("tokens")))
    queue_sizes = dict(totals.groupBy("queue").agg(F.sum("tokens")).collect())

    queued_docs = KeySummary(
        totals.join(_compute_source_shares(totals), "key"), ["key", "range"], "rows"
    ).attach(keyed)
    queued_docs = queued_docs.withColumn("position", col("position") + col("before"))
    return queued_docs, [queue_sizes.get(queue, 0) for queue in range(len(sources) + 1)]


def _compute_source_shares(totals: DataFrame) -> DataFrame:
    """Compute the ``SourceShare`` fields, ``rank`` and ``sizes``, for each source ``key``."""
    sources, num_sources = materialize_measuring(
        totals.groupBy("key", "queue").agg(F.sum("tokens").alias("tokens")), count("*")
    )
    levels = list(range(((num_sources or 1) - 1).bit_length() + 1))
    source_levels = (
        number_rows(sources, ["queue", desc("tokens"), "key"], "rank")
        .withColumn("rank", col("rank") - 1)
        .withColumn("level", explode(lit(levels)))
        .withColumn("group", expr("shiftright(rank, level)"))
    )
    group_keys = ["queue", "level", "group"]
    group_sizes = source_levels.groupBy(*group_keys).agg(
        F.sum("tokens").alias("size"), count("*").alias("rows")
    )
    sizes = sort_array(collect_list(struct("level", "size")))["size"]
    with_sizes = KeySummary(group_sizes, group_keys, "rows").attach(source_levels)
    return with_sizes.groupBy("key", "rank").agg(sizes.alias("sizes"))


def _encode(
    definition: Broadcast, id_type: np.dtype, end_id: int, batches: Batches
) -> Batches:
    source_offsets: Counter[str | None] = Counter()
    for batch in limit_batch_size(batches, text_bytes):
        ids, bounds = byte_encoder(definition.value, id_type).encode(
            batch["text"], end_id
        )
        sizes, positions = np.diff(bounds), []
        for source, size in zip(
            batch["source"].cast(pa.binary()).to_pylist(), sizes.tolist()
        ):
            positions.append(source_offsets[source])
            source_offsets[source] += size
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": sizes,
                "range": batch["range"],
                "position": positions,
                "ids": binary_array(ids, bounds),
            }
        )


def _split_into_chunks(
    mixture: Mixture, size: int, id_type: np.dtype, batches: Batches
) -> Batches:
    """Split documents into slices at the chunk boundaries of their source's token stream."""
    chunks = range(mixture.total // size + 1)
    queue_offsets = lru_cache(maxsize=1 << 14)(
        lambda chunk: mixture.served(chunk * size)
    )

    def iter_slices(
        queue: int, rank: int, sizes: list[int], position: int, num_tokens: int
    ):
        share, offset = SourceShare(rank, sizes), position
        while offset < position + num_tokens:
            queue_position = share.place(offset)
            chunk = (
                bisect_right(
                    chunks, queue_position, key=lambda c: queue_offsets(c)[queue]
                )
                - 1
            )
            yield chunk, offset, offset - position
            offset = share.served(queue_offsets(chunk + 1)[queue])

    input_cols = ("queue", "rank", "sizes", "position", "doc_tokens")
    passthrough_cols = ("doc_id", "source", "doc_tokens", "queue", "rank", "sizes")
    for batch in limit_batch_size(
        batches, lambda batch: batch["doc_tokens"], _TOKENS_PER_SPLIT
    ):
        docs = zip(*(batch[name].to_pylist() for name in input_cols))
        splits = [
            (row, *split) for row, doc in enumerate(docs) for split in iter_slices(*doc)
        ]
        row, chunk, position, start = np.array(splits).T
        ids, bounds = flat_values(batch["ids"], id_type)
        yield pa.record_batch(
            {
                **{name: batch[name].take(row) for name in passthrough_cols},
                "stretch": chunk,
                "position": position,
                "start": start,
                "ids": binary_array(ids, np.append(bounds[row] + start, len(ids))),
            }
        )


def _pack_chunk(
    mixture: Mixture, size: int, length: int, id_type: np.dtype, slices: pa.RecordBatch
) -> pa.RecordBatch:
    chunk_start = slices["stretch"][0].as_py() * size
    slices = slices.sort_by([("rank", "ascending"), ("position", "ascending")])
    ids, slice_bounds = flat_values(slices["ids"], id_type)
    queue, turn_lengths = np.array(
        list(mixture.turns(chunk_start, chunk_start + size, length))
    ).T
    queue_order = np.argsort(queue, kind="stable")
    queue_starts, queue_ends = (
        np.array(mixture.served(n)) for n in (chunk_start, chunk_start + size)
    )
    base_offsets = lengths_to_offsets(queue_ends - queue_starts)[:-1] - queue_starts
    row, slice_offset, turn = _split_at_turns(
        slices,
        np.diff(slice_bounds),
        lengths_to_offsets(turn_lengths[queue_order]),
        base_offsets,
    )

    bounds = np.append(slice_bounds[row] + slice_offset, len(ids))
    output_order = np.argsort(queue_order[turn], kind="stable")
    output_position = np.empty_like(row)
    output_position[output_order] = (
        chunk_start + lengths_to_offsets(np.diff(bounds)[output_order])[:-1]
    )
    sequence_id, offset = np.divmod(output_position, length)
    return pa.record_batch(
        {
            **{
                name: slices[name].take(row)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": slices["start"].to_numpy()[row] + slice_offset,
            "length": np.diff(bounds),
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": binary_array(ids.astype(ID_TYPE), bounds),
        }
    )


def _split_at_turns(
    slices: pa.RecordBatch,
    lengths: np.ndarray,
    turn_bounds: np.ndarray,
    base_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slice row, offset within the slice and turn index of each slice/turn overlap.

    ``turn_bounds`` holds offsets into the concatenated queues. Adding a queue's base offset
    converts a position in that queue to such an offset.
    """
    position = slices["position"].to_numpy()
    base_offset = base_offsets[slices["queue"].to_numpy()]
    # Use Python integers, since the product of two token counts may overflow 64 bits.
    ranks = slices["rank"].to_numpy().astype(object)
    sizes = (
        slices["sizes"].flatten().to_numpy().reshape(len(ranks), -1).T.astype(object)
    )

    def find_turn(row: np.ndarray, slice_offset: np.ndarray | int) -> np.ndarray:
        queue_position = (
            SourceShare(ranks[row], sizes[:, row])
            .place(position[row] + slice_offset)
            .astype(np.int64)
        )
        return (
            np.searchsorted(turn_bounds, base_offset[row] + queue_position, "right") - 1
        )

    # Probe each slice once per turn it spans or once per token, whichever takes fewer probes.
    all_rows = np.arange(len(ranks))
    first_turn = find_turn(all_rows, 0)
    num_probes = np.minimum(find_turn(all_rows, lengths - 1) - first_turn + 1, lengths)
    row = np.repeat(all_rows, num_probes)
    probe = np.arange(len(row)) - lengths_to_offsets(num_probes)[row]
    queue_offset = turn_bounds[first_turn[row] + probe] - base_offset[row]
    source_offset = (
        SourceShare(ranks[row], sizes[:, row]).served(queue_offset).astype(np.int64)
    )
    slice_offset = np.where(
        (num_probes == lengths)[row],
        probe,
        np.maximum(source_offset - position[row], 0),
    )
    turn = find_turn(row, slice_offset)
    is_run_start = run_start_mask(row, turn)
    return row[is_run_start], slice_offset[is_run_start], turn[is_run_start]
