"""Store token ids in raw binary files, indexed by ``doc_id`` with a minimal perfect hash.

A store is a directory accessible to both Spark and ``pyarrow.fs``:

``payload/<shard>.bin``
    Raw little-endian token ids. Reading the files in name order gives the corpus by ``doc_id``.
``index/<part>.mph``
    Perfect hash seeds, followed by one ``ENTRY_TYPE`` per slot. Partitioned by key fingerprint.
``unkeyed/``
    Parquet locations of unindexed rows: null ids, and all but the first row of a duplicate id.
``store.json``
    The token id dtype and the number of index partitions. Written last to commit the store.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from starshelf.llm.arrays import binary_array, lengths_to_offsets, run_start_mask
from starshelf.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    read_table,
    sanitize_utf8,
)
from starshelf.llm.perfect_hash import SEED_TYPE, get_buckets, build_seeds, get_slots
from starshelf.llm.tasks import (
    Batches,
    limit_batch_size,
    group_count,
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
from starshelf.operators.ranking import running_sum
from starshelf.sources.folders import qualify_path
from starshelf.sources.scratch import (
    materialize,
    materialize_measuring,
    new_scratch_path,
)

SHARD_TOKENS = 1 << 27
KEYS_PER_PART = 500_000

_LOCATION_COLUMNS = ["shard", "offset", "n_tokens", "start"]
ENTRY_TYPE = np.dtype([(name, "<i8") for name in ("fingerprint", *_LOCATION_COLUMNS)])

# Spark's xxhash64 seed. The hash is bijective on 64-bit keys, so lookups have no false positives.
_FINGERPRINT_SEED = 42
_TOKENS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Create one with ``write`` or load an existing one with ``open``."""

    path: str
    id_type: str
    parts: int

    @classmethod
    def write(
        cls, docs_df: DataFrame, path: str, tokenizer_path: str, end_id: int
    ) -> "TokenStore":
        """Tokenize each text with byte-level BPE, append ``end_id`` and write a new store.

        Null text is treated as empty, and text length is unlimited. All rows are stored, including
        duplicates, with null ids last. Empty input produces an empty store. Other columns are
        ignored. Task retries are idempotent: they write the same bytes to the same file name.
        """
        spark = docs_df.sparkSession
        path = qualify_path(docs_df.sparkSession, path)
        fs, directory = _resolve_filesystem(path)
        if fs.get_file_info(pyarrow.fs.FileSelector(directory, allow_not_found=True)):
            raise FileExistsError(f"{path} is not empty.")
        definition = broadcast_tokenizer(spark, tokenizer_path)
        id_type = smallest_id_type(definition.value, end_id)

        texts_df = docs_df.select(
            *identity_columns(),
            col("doc_id").cast("long"),
            sanitize_utf8().alias("text"),
        )
        sorted_df = texts_df.repartitionByRange(*IDENTITY_COLUMNS).sortWithinPartitions(
            *IDENTITY_COLUMNS
        )
        write_payload = partial(_write_payload, path, definition, id_type, end_id)
        locations_df, num_rows = materialize_measuring(
            map_batches(
                sorted_df,
                write_payload,
                "doc_id long, shard long, offset long, n_tokens long",
            ),
            F.count("*"),
        )
        store = cls(path, id_type.str, group_count(spark, num_rows, KEYS_PER_PART))
        store._index(_with_global_start(locations_df))
        with _atomic_write(f"{path}/store.json") as file:
            file.write(
                json.dumps({"id_type": store.id_type, "parts": store.parts}).encode()
            )
        return store

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open the store at a URI or an absolute local path."""
        with _open(f"{path}/store.json") as file:
            return cls(path, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if absent. Uses three small reads, no Spark."""
        fingerprint = xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), _FINGERPRINT_SEED
        )
        key = np.array([fingerprint], np.uint64).view(np.int64)
        with _open(self._part(key[0] % self.parts)) as index_file:
            num_slots = index_file.size() // (SEED_TYPE.itemsize + ENTRY_TYPE.itemsize)
            if not num_slots:
                return None
            seed = _read(index_file, SEED_TYPE, get_buckets(key, num_slots)[0], 1)
            slot = get_slots(key, seed, num_slots)[0]
            (entry,) = _read(
                index_file, ENTRY_TYPE, slot, 1, after=num_slots * SEED_TYPE.itemsize
            )
        if entry["fingerprint"] != key[0]:
            return None
        with _open(_shard_path(self.path, entry["shard"])) as payload_file:
            return _read(
                payload_file, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` for each distinct ``doc_id`` in ``keys``.

        Keys not in the store are omitted. ``start`` is the document's token offset in the corpus.
        """
        doc_ids_df = keys.select(col("doc_id").cast("long")).dropna().distinct()
        schema = ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_COLUMNS))
        return self._fetch(
            map_groups(self._routed(doc_ids_df), "part", self._find, schema)
        )

    def unkeyed(self, spark: SparkSession) -> DataFrame:
        """Return the unindexed rows, with the same schema as ``lookup``."""
        return self._fetch(spark.read.parquet(f"{self.path}/unkeyed"))

    def _index(self, locations_df: DataFrame) -> None:
        first_location = F.min(struct(*_LOCATION_COLUMNS)).alias("first")
        keyed_df = (
            locations_df.dropna()
            .groupBy("doc_id")
            .agg(first_location)
            .select("doc_id", "first.*")
        )
        keyed_df = materialize(keyed_df)
        locations_df.join(keyed_df, "start", "left_anti").write.parquet(
            f"{self.path}/unkeyed"
        )
        partitions_df = locations_df.sparkSession.range(self.parts).toDF("part")
        entries_df = self._routed(keyed_df).unionByName(
            partitions_df, allowMissingColumns=True
        )
        map_groups(entries_df, "part", self._write_part, "part long").count()

    def _routed(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("fingerprint", xxhash64("doc_id"))
        return df.withColumn("part", pmod("fingerprint", lit(self.parts)))

    def _part(self, partition_id: int) -> str:
        return f"{self.path}/index/{partition_id:08d}.mph"

    def _write_part(self, batch: pa.RecordBatch) -> None:
        partition_id = batch["part"][0].as_py()
        batch = batch.drop_null()
        keys = batch["fingerprint"].to_numpy()
        seeds = build_seeds(keys)
        entries = np.empty(len(keys), ENTRY_TYPE)
        slots = get_slots(keys, seeds[get_buckets(keys, len(keys))], len(keys))
        for name in ENTRY_TYPE.names:
            entries[name][slots] = batch[name].to_numpy()
        with _atomic_write(self._part(partition_id)) as index_file:
            index_file.write(seeds.tobytes() + entries.tobytes())

    def _find(self, batch: pa.RecordBatch) -> pa.RecordBatch | None:
        with _open(self._part(batch["part"][0].as_py())) as index_file:
            num_slots = index_file.size() // (SEED_TYPE.itemsize + ENTRY_TYPE.itemsize)
            if not num_slots:
                return None
            seeds = _read(index_file, SEED_TYPE, 0, num_slots)
            entries = _read(index_file, ENTRY_TYPE, 0, num_slots, after=seeds.nbytes)
        keys = batch["fingerprint"].to_numpy()
        candidates = entries[
            get_slots(keys, seeds[get_buckets(keys, num_slots)], num_slots)
        ]
        locations = {
            "doc_id": batch["doc_id"],
            **{name: candidates[name] for name in _LOCATION_COLUMNS},
        }
        return pa.record_batch(locations).filter(candidates["fingerprint"] == keys)

    def _fetch(self, locations_df: DataFrame) -> DataFrame:
        partitioned_df = locations_df.repartition(
            floor(col("start") / _TOKENS_PER_READ)
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("start"),
            self._read_payload,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _read_payload(self, batches: Batches) -> Batches:
        for batch in limit_batch_size(
            batches, lambda batch: batch["n_tokens"], _TOKENS_PER_READ
        ):
            shard_ids = batch["shard"].to_numpy()
            file_offsets = batch["offset"].to_numpy()
            output_offsets = lengths_to_offsets(batch["n_tokens"])
            token_ids = np.empty(output_offsets[-1], ID_TYPE)
            # Coalesce documents that are contiguous in a file into a single read.
            read_starts = np.flatnonzero(
                run_start_mask(shard_ids, file_offsets - output_offsets[:-1])
            )
            for start, stop in zip(read_starts, [*read_starts[1:], len(shard_ids)]):
                buffer = token_ids[output_offsets[start] : output_offsets[stop]]
                with _open(_shard_path(self.path, shard_ids[start])) as payload_file:
                    buffer[:] = _read(
                        payload_file,
                        np.dtype(self.id_type),
                        file_offsets[start],
                        len(buffer),
                    )
            result = batch.select(["doc_id", "start", "n_tokens"])
            yield result.append_column("ids", binary_array(token_ids, output_offsets))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a scratch store and return offsets, counts and checksums."""
    docs_df = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    store = TokenStore.write(docs_df, path, get_tokenizer_path(BYTE_BPE), end_id=0)
    tokens_df = store.lookup(docs_df).union(store.unkeyed(spark))
    return tokens_df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _write_payload(
    path: str, definition: Broadcast, id_type: np.dtype, end_id: int, batches: Batches
) -> Batches:
    def tokenize_and_shard() -> Iterator[tuple]:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        shard_id, shard_size = next(shard_ids), 0
        for batch in limit_batch_size(batches, text_bytes):
            if shard_size >= SHARD_TOKENS:
                shard_id, shard_size = next(shard_ids), 0
            token_ids, offsets = byte_encoder(definition.value, id_type).encode(
                batch["text"], end_id
            )
            yield shard_id, batch["doc_id"], token_ids, offsets + shard_size
            shard_size += len(token_ids)

    for shard_id, chunks in groupby(tokenize_and_shard(), key=lambda chunk: chunk[0]):
        with _atomic_write(_shard_path(path, shard_id)) as payload_file:
            for _, doc_ids, token_ids, offsets in chunks:
                payload_file.write(pa.py_buffer(token_ids))
                locations = [
                    doc_ids,
                    np.full(len(doc_ids), shard_id),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    locations, names=["doc_id", "shard", "offset", "n_tokens"]
                )


def _with_global_start(locations_df: DataFrame) -> DataFrame:
    sizes_df = materialize(
        locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    ends_df = running_sum(sizes_df, ["shard"], "size", "end")
    starts_df = materialize(
        ends_df.select("shard", (col("end") - col("size")).alias("start"))
    )
    return locations_df.join(starts_df, "shard").withColumn(
        "start", col("start") + col("offset")
    )


def _shard_path(path: str, shard_id: int) -> str:
    return f"{path}/payload/{shard_id:016x}.bin"


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _open(path: str) -> pa.NativeFile:
    fs, file_path = _resolve_filesystem(path)
    return fs.open_input_file(file_path)


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, num_items: int, after: int = 0
) -> np.ndarray:
    data = file.read_at(num_items * dtype.itemsize, after + start * dtype.itemsize)
    return np.frombuffer(data, dtype, num_items)


@contextmanager
def _atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success."""
    fs, file_path = _resolve_filesystem(path)
    directory = file_path.rpartition("/")[0]
    temp_path = f"{directory}/.{uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, file_path)
