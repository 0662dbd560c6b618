"""Build training sequences from raw documents: filter, deduplicate documents and substrings, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starshelf.llm.corpus import read_table
from starshelf.llm.minhash import drop_near_duplicates
from starshelf.llm.packing import pack
from starshelf.llm.quality import drop_low_quality
from starshelf.llm.suffix_dedup import deduplicate_substrings
from starshelf.llm.tokens import BYTE_BPE, get_tokenizer_path
from starshelf.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents. Null and empty texts count as short."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Duplicate rows are kept once. Texts without words never match and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100 bytes or more and update ``n_chars``.

    Documents left empty are dropped; null and empty input texts pass through unchanged.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    An empty text is encoded as just the end-of-text token.
    """
    return pack(docs, get_tokenizer_path(BYTE_BPE)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
