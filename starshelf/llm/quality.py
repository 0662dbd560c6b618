"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules reject documents that are too short or too repetitive. The rest are converted to
feature vectors and rejected if their Mahalanobis distance is large under a robust estimate of their
stratum's mean and covariance (see ``robust``). Everything runs as Spark SQL expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from starshelf.functions.columns import let, alias_columns
from starshelf.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    read_table,
    text_or_empty,
    without,
)
from starshelf.llm.robust import RobustModel, chi_square_quantile
from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import materialize, passing_storage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Smaller strata fall back to their language, and smaller languages to the whole corpus.
MIN_STRATUM_SIZE = 50
# Expected fraction of documents rejected if the features are normally distributed.
FALSE_POSITIVE_RATE = 1e-6

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Feature -> bounds on its standard deviation floor. Square roots stabilize the variance of ratios.
# Most texts have no repetition, so a stratum's upper tail determines how much is normal.
_FEATURES = {
    "ln(word_chars / n_words)": (0.05, 0.05),
    "sqrt(n_symbols / word_chars)": (0.03, 0.03),
    "sqrt(n_capitals / word_chars)": (0.06, 0.06),
    "sqrt(n_dup_lines / n_lines)": (0.1, 0.15),
    "sqrt(n_repeat_words / n_words)": (0.1, 0.15),
}
# Java's \S matches any character except a space and \x09 to \x0D.
_WORD = r"\S+"
_POSITION_BITS = 31


def assess_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_stratum_size: int = MIN_STRATUM_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the
    words covered by repeated trigrams. ``distance`` is the squared Mahalanobis distance, or null if
    a base rule failed. Null text is treated as empty, and text length is unbounded. A null ``lang``
    or ``source`` is grouped like any other value. Rows with null ids and duplicate rows are
    preserved and contribute to the estimates. Other columns are ignored.
    """
    return _classify_documents(docs, false_positive_rate, min_stratum_size).drop(
        *IDENTITY_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_stratum_size: int = MIN_STRATUM_SIZE,
) -> DataFrame:
    """Return the documents that ``assess_quality`` never rejects, preserving all columns."""
    return without(
        docs,
        _classify_documents(docs, false_positive_rate, min_stratum_size).filter(
            "NOT kept"
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def _classify_documents(
    docs: DataFrame, false_positive_rate: float, min_stratum_size: int
) -> DataFrame:
    with passing_storage(docs.sparkSession) as persist_result:
        stats = materialize(_compute_text_statistics(docs))
        features = array(*map(expr, _FEATURES))
        candidates = stats.filter("NOT base_failed").withColumn("features", features)
        candidates = materialize(
            _strata(candidates, min_stratum_size).attach(candidates)
        )
        training_rows = candidates.select(
            "features", explode("fitted_in").alias("stratum")
        )
        scored = RobustModel(training_rows, *zip(*_FEATURES.values())).with_distance(
            candidates
        )

        threshold = chi_square_quantile(1 - false_positive_rate, len(_FEATURES))
        is_inlier = coalesce(col("distance") <= threshold, lit(False)).alias("kept")
        all_docs = scored.unionByName(
            stats.filter("base_failed"), allowMissingColumns=True
        )
        return persist_result(
            all_docs.select(
                *IDENTITY_COLUMNS,
                "doc_id",
                *STATISTICS,
                "base_failed",
                is_inlier,
                "distance",
            )
        )


def _strata(candidates: DataFrame, min_stratum_size: int) -> KeySummary:
    """Assign each language/source ``group`` the most granular ``stratum`` with enough documents.

    A pooled stratum is fitted on all its documents, including those assigned a more granular one,
    so ``fitted_in`` lists every active stratum that contains the group.
    """
    groups = materialize(
        candidates.groupBy("group", "language").agg(F.count("*").alias("in_group"))
    )
    language_counts = groups.groupBy("language").agg(
        F.sum("in_group").alias("in_language"),
        F.min("in_group").alias("in_smallest_group"),
        F.count("*").alias("groups"),
    )
    languages = KeySummary(language_counts, ["language"], "groups")

    def meets_min_size(count_col: str) -> Column:
        return col(count_col) >= min_stratum_size

    needs_corpus_fallback = not languages.rows.filter(
        ~meets_min_size("in_language")
    ).isEmpty()
    active_strata = array_compact(
        array(
            when(meets_min_size("in_group"), col("group")),
            when(
                meets_min_size("in_language") & ~meets_min_size("in_smallest_group"),
                col("language"),
            ),
            when(lit(needs_corpus_fallback), "corpus"),
        )
    )
    assignments = languages.attach(groups).select(
        "group",
        "in_group",
        get(active_strata, 0).alias("stratum"),
        active_strata.alias("fitted_in"),
    )
    return KeySummary(assignments, ["group"], "in_group")


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    tokenized = docs.select(
        *identity_columns(),
        "doc_id",
        to_json(array(struct("lang", "source"))).alias("group"),
        to_json(struct("lang")).alias("language"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return tokenized.select(
        *IDENTITY_COLUMNS, "doc_id", "group", "language", *alias_columns(counts)
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, prefiltering cheaply by hash and verifying by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def pack_hash_and_position(start: Column) -> Column:
        packed = shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)
        return coalesce(packed, lit(0))

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    hashes = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_position
    )
    candidates = _filter_duplicates_by_key(
        hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    total = let(sort_array(repeated["start"]), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, total).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. It must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_adjacent)

    return let(sort_array(items), keep_duplicates)
