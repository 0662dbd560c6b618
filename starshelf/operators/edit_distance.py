"""Edit-distance self-join that avoids comparing every pair of texts.

If a text is split into ``max_edits + 1`` segments, at least one is unchanged by the edits and stays
near its original position (Li, Deng, Wang and Feng, VLDB 2012). Texts that share a segment become
candidate pairs. Texts that share a very frequent segment, such as the numbered volumes of a series,
are matched on deletion variants instead, which are more selective. Neither filter produces false
negatives, and both use the full text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    factorial,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from starshelf.operators.skew import KeySummary, tiled_join
from starshelf.sources.scratch import materialize

# A segment is hot if its text count exceeds both this and the estimated deletion variants per text.
MIN_CROWD = 100


def edit_distance_self_join(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return ``text_id``, ``other_id`` and ``distance`` for same-block pairs within ``max_edits``.

    ``texts`` must be materialized, with one ``text_id`` per distinct ``block`` and ``text``. Each
    pair appears once. An edit inserts, deletes or replaces one code point.
    """
    segments = _generate_segments(texts, max_edits)
    shared_segments = KeySummary(
        segments.groupBy("signature")
        .agg(
            count("*").alias("uses"),
            count_if("is_own").alias("owners"),
            F.max("length").alias("longest"),
        )
        .filter((col("uses") > 1) & (col("owners") > 0)),
        ["signature"],
        "uses",
    )
    variants_per_text = F.pow("longest", max_edits) / factorial(lit(max_edits))
    is_hot = col("owners") > greatest(variants_per_text, lit(MIN_CROWD))
    matches = shared_segments.attach(segments)
    signatures = matches.filter(~is_hot).select("signature", "text_id", "is_own")
    if not shared_segments.rows.filter(is_hot).isEmpty():
        hot_texts = texts.join(matches.filter(is_hot), "text_id", "left_semi")
        signatures = signatures.unionByName(_deletion_variants(hot_texts, max_edits))
    signatures = materialize(signatures)

    id_cols = ["text_id", "other_id"]
    candidates = (
        tiled_join(
            signatures.filter("is_own").select("signature", "text_id"),
            signatures.select("signature", col("text_id").alias("other_id")),
            ["signature"],
        )
        .filter(col("text_id") != col("other_id"))
        .select(least(*id_cols).alias("text_id"), greatest(*id_cols).alias("other_id"))
        .distinct()
    )
    others = texts.select(
        col("text_id").alias("other_id"), "block", col("text").alias("other")
    )
    return (
        candidates.join(texts, "text_id")
        .join(others, ["other_id", "block"])
        .select(*id_cols, levenshtein("text", "other", max_edits).alias("distance"))
        .filter(col("distance") >= 0)
    )


def _generate_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash each text's segments, plus probe substrings to match texts of equal or lower length."""
    # Enumerate a segment's possible shifts, given `segment` edits before it and the rest after it.
    probes = [
        struct(
            lit(length_diff).alias("extra"),
            lit(segment).alias("piece"),
            lit(shift).alias("shift"),
        )
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    segment = col("piece")
    target_length = col("length") - col("extra")

    def boundary(index: Column) -> Column:
        return floor(index * target_length / (max_edits + 1)).cast("int")

    start = boundary(segment) + col("shift")
    size = boundary(segment + 1) - boundary(segment)
    signature = xxhash64(
        "block", target_length, segment, substring("text", start + 1, size)
    )
    return (
        texts.withColumn("length", length("text"))
        .select("*", inline(array(*probes)))
        .filter((target_length >= 0) & (start >= 0))
        .select(
            signature.alias("signature"),
            "text_id",
            "length",
            ((col("extra") == 0) & (col("shift") == 0)).alias("is_own"),
        )
    )


def _deletion_variants(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return signatures shared by multiple texts after deleting up to ``max_edits`` code points."""
    # Repartition before the explodes multiply the rows. A position past the end deletes nothing.
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    variants = texts.repartition(num_partitions, "text_id").withColumn("at", lit(0))
    for _ in range(max_edits):
        positions = explode(sequence("at", length("text")))
        shortened = concat(left("text", "at"), substr("text", col("at") + 2))
        variants = variants.withColumn("at", positions).withColumn("text", shortened)
    variants = variants.select(xxhash64("block", "text").alias("signature"), "text_id")
    shared_counts = (
        variants.groupBy("signature")
        .agg(
            count("*").alias("uses"),
            (F.min("text_id") < F.max("text_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    shared_variants = KeySummary(shared_counts, ["signature"], "uses").attach(
        variants, "left_semi"
    )
    return shared_variants.distinct().withColumn("is_own", lit(True))
