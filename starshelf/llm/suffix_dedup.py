"""Exact substring deduplication across a corpus, using a sparse suffix array.

1. Each ``min_bytes`` window is assigned an anchor (see ``anchors``). Only anchor hashes are
   shuffled; if a hash is unique in the corpus, its windows are unique too.
2. Contexts of the remaining anchors are partitioned by hash. The suffixes starting at each anchor
   are sorted, as are the reversed prefixes ending there (see ``suffix_sort``). Two windows match if
   their common extensions in both directions cover them. All but the first are duplicates.
3. A hot anchor with too many contexts would overload its task. Its contexts rerun both steps with
   each window as its own anchor, which distributes them as widely as possible.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from starshelf.llm.anchors import Contexts, find_contexts
from starshelf.llm.arrays import (
    binary_array,
    flat_values,
    duplicate_mask,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    merge_spans,
)
from starshelf.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    read_table,
    text_or_empty,
    join_results,
)
from starshelf.llm.suffix_sort import sort_suffixes
from starshelf.llm.tasks import (
    Batches,
    limit_batch_size,
    group_count,
    map_batches,
    map_groups,
    text_bytes,
)
from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import (
    materialize,
    materialize_measuring,
    passing_storage,
)

MIN_BYTES = 100
CROWDED_CONTEXTS = 1_000
ANCHORS_PER_BUCKET = 250_000

# Key of a text piece: a whole document, or a context at byte offset ``origin`` in its document.
_PIECE = [*IDENTITY_COLUMNS, "origin"]
_CUT = ["start", "size", "anchor", "fingerprint"]
_RECORD = np.dtype(
    [
        *((name, "<i8") for name in ("id", "twin", "fingerprint")),
        *((name, "<i4") for name in ("origin", "start", "size", "anchor")),
        ("state", "i1"),
    ]
)
_RECORD_SCHEMA = "id long, twin long, fingerprint long, origin int, start int, size int, anchor int, state byte"
# Context states that a task can determine from its own batch alone.
_UNDECIDED, _SHARED, _COPY = range(3)

_CUT_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = MIN_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Add ``spans`` (maximal ranges of removed UTF-8 bytes) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a ``min_bytes`` substring that also occurs earlier, either in a
    document with a smaller ``doc_id`` or in the same text. Substrings never cross document
    boundaries and are matched against the original input. With ``whole_characters``, partially
    covered characters are preserved.

    All rows and their other columns are retained. Null text is treated as empty, and text length
    is unlimited. Null and duplicate ids are ordered as described in ``corpus``, so duplicate rows
    do not eliminate each other.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    text = text_or_empty().cast("binary")
    pieces_df = docs_df.select(
        *identity_columns(), lit(0).alias("origin"), text.alias("text")
    )
    pieces_df = pieces_df.filter(length("text") >= min_bytes)

    with passing_storage(docs_df.sparkSession) as persist_result:
        total_bytes = pieces_df.agg(F.sum(length("text"))).first()[0] or 0
        duplicates_df = _find_repeated_spans(
            pieces_df, total_bytes, min_bytes, anchor_size=(min_bytes + 2) // 3
        )
        spans = collect_list(struct("start", "end")).alias("spans")
        annotated_df = join_results(
            docs_df, persist_result(duplicates_df.groupBy(*IDENTITY_COLUMNS).agg(spans))
        )

    @arrow_udf(_CUT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans, whole_characters)

    result_df = annotated_df.withColumn(
        "kept", remove_spans_udf(text, coalesce("spans", array()))
    )
    return result_df.withColumns({"spans": col("kept.spans"), "kept": col("kept.kept")})


def deduplicate_substrings(docs_df: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents that become empty."""
    nested_df = docs_df.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = remove_repeats(nested_df, min_bytes, whole_characters=True)
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    should_keep = (length("kept") > 0) | (F.size("spans") == 0)
    # Avoid a filter: it would be pushed below the projection and run the UDF twice per row.
    return deduped_df.select(
        inline(when(should_keep, array(col("row").withField("text", text))))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics and a SHA-256 digest of the remaining bytes."""
    deduped_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_repeated_spans(
    pieces_df: DataFrame, size: int, window: int, anchor_size: int
) -> DataFrame:
    """Return spans covering all duplicate windows in ``pieces_df``, which totals ``size`` bytes."""
    expected_anchors = 2 * size // (window - anchor_size + 2)
    buckets = group_count(pieces_df.sparkSession, expected_anchors, ANCHORS_PER_BUCKET)
    bucket_contexts = partial(
        _bucket_contexts, window=window, anchor_size=anchor_size, buckets=buckets
    )
    bucketed_df = map_batches(pieces_df, bucket_contexts, "bucket long, records binary")
    candidates_df = materialize(
        map_groups(bucketed_df, "bucket", _drop_unique, _RECORD_SCHEMA)
    )

    start = col("origin") + col("start")
    duplicates_df = candidates_df.filter(col("state") == _COPY).select(
        *IDENTITY_COLUMNS, start.alias("start"), (start + col("size")).alias("end")
    )
    shared_df = candidates_df.filter(col("state") != _COPY)
    if anchor_size < window:
        hot_keys_df = (
            shared_df.groupBy("fingerprint")
            .count()
            .filter(col("count") > CROWDED_CONTEXTS)
        )
        shared_df = KeySummary(hot_keys_df, ["fingerprint"], "count").attach(
            shared_df, "left"
        )
        is_skewed = col("count").isNotNull()
    else:
        is_skewed = lit(False)
    slices = collect_set(struct(*_CUT, is_skewed.alias("crowded"))).alias("cuts")
    slices_df = pieces_df.join(
        shared_df.groupBy(*_PIECE).agg(slices), _PIECE
    ).dropDuplicates(_PIECE)
    contexts_df, skewed_bytes = materialize_measuring(
        map_batches(
            slices_df,
            _extract_contexts,
            "id long, twin long, origin int, text binary, anchor int, fingerprint long, "
            "crowded boolean",
        ),
        F.sum(when(col("crowded"), length("text"))),
    )

    partitioned_df = contexts_df.filter(~col("crowded")).repartition("fingerprint")
    partitioned_df = partitioned_df.sortWithinPartitions("fingerprint", *_PIECE)
    spans_df = duplicates_df.union(
        map_batches(
            partitioned_df,
            partial(_compare_contexts, window=window),
            duplicates_df.schema,
        )
    )
    if skewed_bytes:
        skewed_df = contexts_df.filter("crowded").select(*_PIECE, "text")
        spans_df = spans_df.union(
            _find_repeated_spans(skewed_df, skewed_bytes, window, anchor_size=window)
        )
    return spans_df


def _bucket_contexts(
    batches: Batches, window: int, anchor_size: int, buckets: int
) -> Batches:
    """Bucket context records by anchor hash and pack each bucket into one row per batch."""
    for batch in limit_batch_size(batches, text_bytes):
        batch = batch.sort_by([(name, "ascending") for name in _PIECE])
        batch = batch.filter(
            run_start_mask(*(batch[name].to_numpy() for name in _PIECE))
        )
        records = _build_context_records(batch, window, anchor_size)

        # One record per batch is enough to show that an anchor is shared. Salt the rest so that
        # a hot anchor does not skew its bucket.
        bucket_keys = records["fingerprint"].astype(np.uint64)
        shared_idx = np.flatnonzero(records["state"] != _UNDECIDED)
        salted_idx = np.delete(
            shared_idx, np.unique(bucket_keys[shared_idx], return_index=True)[1]
        )
        bucket_keys[salted_idx] = mix64(
            (records["twin"][salted_idx] + salted_idx).view(np.uint64)
        )

        bucket_ids = (bucket_keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        packed = binary_array(records.take(order), np.append(bucket_starts, len(order)))
        yield pa.record_batch(
            {"bucket": bucket_ids[order[bucket_starts]], "records": packed}
        )


def _build_context_records(
    batch: pa.RecordBatch, window: int, anchor_size: int
) -> np.ndarray:
    """Build context records from sorted pieces, merging each run of duplicates into one record."""
    data, offsets = flat_values(batch["text"])
    contexts = find_contexts(data, offsets, window, anchor_size)
    state = np.where(duplicate_mask(contexts.fingerprint), _SHARED, _UNDECIDED)
    state[
        _find_duplicate_contexts(
            data.tobytes(), contexts, np.flatnonzero(state == _SHARED)
        )
    ] = _COPY

    is_record_start = run_start_mask(contexts.text, state) | (state != _COPY)
    piece_idx = contexts.text[is_record_start]
    start = contexts.start[is_record_start]
    records = np.empty(len(piece_idx), _RECORD)
    for name in _PIECE:
        records[name] = batch[name].to_numpy()[piece_idx]
    records["fingerprint"] = contexts.fingerprint[is_record_start].view(np.int64)
    records["start"] = start - offsets[piece_idx]
    records["size"] = contexts.end[np.roll(is_record_start, -1)] - start
    records["anchor"] = contexts.anchor[is_record_start] - start
    records["state"] = state[is_record_start]
    return records


def _find_duplicate_contexts(
    data: bytes, contexts: Contexts, candidates: np.ndarray
) -> np.ndarray:
    first_seen: dict[bytes, int] = {}
    spans = zip(candidates, contexts.start[candidates], contexts.end[candidates])
    first_indices = (
        first_seen.setdefault(data[start:end], index) for index, start, end in spans
    )
    return candidates[
        np.fromiter(first_indices, np.int64, len(candidates)) != candidates
    ]


def _drop_unique(bucket: pa.RecordBatch) -> pa.RecordBatch:
    records, _ = flat_values(bucket["records"], _RECORD)
    records = records[
        duplicate_mask(records["fingerprint"]) | (records["state"] != _UNDECIDED)
    ]
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in _RECORD.names}
    )


def _extract_contexts(batches: Batches) -> Batches:
    for batch in limit_batch_size(batches, text_bytes):
        data, offsets = flat_values(batch["text"])
        slices = pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
        piece_idx = np.repeat(np.arange(batch.num_rows), batch["cuts"].value_lengths())
        start, data = offsets[piece_idx] + slices["start"].to_numpy(), data.tobytes()
        spans = zip(start.tolist(), (start + slices["size"].to_numpy()).tolist())
        yield pa.record_batch(
            {
                **{name: batch[name].take(piece_idx) for name in IDENTITY_COLUMNS},
                "origin": pc.add(batch["origin"].take(piece_idx), slices["start"]),
                "text": pa.array(
                    [data[start:end] for start, end in spans], pa.binary()
                ),
                **{name: slices[name] for name in ("anchor", "fingerprint", "crowded")},
            }
        )


def _compare_contexts(batches: Batches, window: int) -> Batches:
    """Find duplicate spans in contexts that are already sorted by fingerprint and position."""
    carryover: list[pa.RecordBatch] = []
    for batch in limit_batch_size(batches, text_bytes):
        contexts = pa.concat_batches([*carryover, batch])
        first_start, last_start, has_new_window = _find_repeated_windows(
            contexts, window
        )
        # All windows in a context overlap, so its duplicates form a single span.
        origin = contexts["origin"].to_numpy()
        spans = contexts.select(IDENTITY_COLUMNS).append_column(
            "start", pa.array(origin + first_start)
        )
        yield spans.append_column("end", pa.array(origin + last_start + window)).filter(
            last_start >= 0
        )

        fingerprint = contexts["fingerprint"].to_numpy()
        carryover = [contexts.filter(has_new_window & (fingerprint == fingerprint[-1]))]


def _find_repeated_windows(
    contexts: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Find the duplicate windows in each context.

    Returns the start offsets of the first and last duplicate window (-1 if there are none), and
    whether the context contains the first occurrence of any window.
    """
    data, offsets = flat_values(contexts["text"])
    group_keys = contexts["fingerprint"].to_numpy()
    prefix_lengths = contexts["anchor"].to_numpy()
    anchors = offsets[:-1] + prefix_lengths
    suffix_lengths = offsets[1:] - anchors
    forward_order, forward_lcp = sort_suffixes(
        data, anchors, suffix_lengths, group_keys
    )
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, prefix_lengths, group_keys
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    first_start, last_start = np.full((2, len(group_keys)), -1, np.int32)
    has_new_window = np.zeros(len(group_keys), bool)
    for anchor_offset in range(prefix_lengths.max() + 1):
        context_idx = np.flatnonzero(
            (prefix_lengths >= anchor_offset)
            & (suffix_lengths >= window - anchor_offset)
        )
        prefix_ids = np.cumsum(backward_lcp < anchor_offset)[backward_rank[context_idx]]
        suffix_ids = np.cumsum(forward_lcp < window - anchor_offset)[
            forward_rank[context_idx]
        ]
        first_seen = np.unique(
            prefix_ids * (len(group_keys) + 1) + suffix_ids, return_index=True
        )[1]
        has_new_window[context_idx[first_seen]] = True
        duplicate_idx = np.delete(context_idx, first_seen)
        first_start[duplicate_idx] = prefix_lengths[duplicate_idx] - anchor_offset
        np.maximum(last_start, first_start, out=last_start)
    return first_start, last_start, has_new_window


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    offsets = lengths_to_offsets(spans.value_lengths())
    spans_per_text: list[list[tuple[int, int]]] = []

    def iter_deduped_texts() -> Iterator[bytes]:
        for value, low, high in zip(texts, offsets, offsets[1:]):
            text, removed_spans = value.as_py(), []
            if low < high:
                removed_spans = list(
                    zip(*merge_spans(starts[low:high], ends[low:high]))
                )
            if whole_characters:
                removed_spans = list(_align_to_char_boundaries(text, removed_spans))
            spans_per_text.append(removed_spans)
            boundaries = [
                0,
                *(pos for span in removed_spans for pos in span),
                len(text),
            ]
            yield b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )

    deduped_texts = pa.array(iter_deduped_texts(), pa.binary(), size=len(texts))
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.StructArray.from_arrays(
        [pa.array(spans_per_text, spans_type), deduped_texts], ["spans", "kept"]
    )


def _align_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    def is_continuation_byte(pos: int) -> bool:
        return pos < len(text) and text[pos] & 0xC0 == 0x80

    for start, end in spans:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            yield start, end
