"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array gives the number of
distinct pages containing each substring. Substrings on at least half of the pages form the host's
*template*. Blocks covered by the template are removed and the unique text between them is kept.

Frequency cannot detect ads or comments that differ on every page, or any boilerplate on a
single-page host, so the remaining blocks are also filtered using labels in the markup.

A large host is partitioned into cohorts of bounded size, each of which reports its frequent
substrings. This gives a lower and an upper bound on every substring's count. The few substrings
whose bounds straddle a threshold are recounted in all cohorts, so the template does not depend on
the partitioning.

One section or language of a large host may have boilerplate that most of the host's pages lack.
Outside declared articles, long substrings of the remaining text are therefore also removed once
they reach a fixed page count. A host can have an unbounded number of these, so they are counted
and joined as rows.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count_distinct,
    flatten,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from starshelf.llm.arrays import (
    hash_strings,
    hash_windows,
    lengths_to_offsets,
    rank_windows,
    run_start_mask,
)
from starshelf.llm.corpus import read_table, text_or_empty, sanitize_utf8
from starshelf.llm.html_blocks import ARTICLE, UNDECLARED, Block, Page
from starshelf.llm.tasks import (
    Batches,
    limit_batch_size,
    map_batches,
    map_groups,
    text_bytes,
)
from starshelf.operators.skew import HOT_FROM_ROWS, KeySummary
from starshelf.sources.scratch import materialize, passing_storage

REPEAT_TOKENS = 5
COHORT_BYTES = 1 << 20

# Minimum fraction and number of a host's pages that must contain a template substring.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 2
# Articles quote each other, so text inside a declared article uses stricter thresholds.
NOTICE_SHARE, NOTICE_PAGES = 0.8, 8
# Word n-gram length and minimum page count for boilerplate outside articles, for any host size.
SECTION_WORDS, SECTION_PAGES = 8, 100
# A cohort reports substrings found on at least this fraction of its pages. Any value up to
# TEMPLATE_SHARE gives the same result and only affects performance.
REPORTED_SHARE = TEMPLATE_SHARE / 2

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of each row's ``html`` and its ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in page order. Null html is treated as empty, and there is no page length limit. A page whose
    url is null or has no host is filtered by its markup only. Duplicate pages are counted once and
    keep their text. Duplicate rows and rows with null ids are preserved; other columns are ignored.
    """
    host = regexp_extract(lower(text_or_empty("url")), _HOST, 1)
    pages = pages.select(
        "page_id", "url", sanitize_utf8("html").alias("text"), host.alias("host")
    )
    added_fields = StructType.fromDDL(
        "host string, page long, is_article boolean, blocks array<string>"
    )
    schema = StructType([*pages.schema[:2], *added_fields]).toNullable()
    page_blocks = map_batches(
        _find_host_templates(pages).attach(pages, "left"), _extract_blocks, schema
    )
    page_blocks = materialize(
        page_blocks.withColumn("row", monotonically_increasing_id())
    )
    text = array_join("blocks", " ").alias("text")
    extracted = _drop_section_boilerplate(page_blocks).select("page_id", "url", text)
    return extracted.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every web page, without menus, ads and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _find_host_templates(pages: DataFrame) -> KeySummary:
    """Return each host's template fingerprints, numbering at most twice its mean tokens per page."""
    host_sizes = pages.groupBy("host").agg(
        F.count("*").alias("rows"),
        (floor(F.sum(octet_length("text")) / COHORT_BYTES) + 1).alias("cohorts"),
    )
    hosts = KeySummary(host_sizes.filter("rows > 1"), ["host"], "rows")
    pages_with_host = pages.filter("host != ''").select("host", "text")
    streams = map_batches(
        pages_with_host, _tokenize_pages, "host string, stream string"
    )

    def collect_fingerprints(is_common: Column) -> Column:
        return sort_array(collect_list(when(is_common, col("fingerprint"))))

    with passing_storage(pages.sparkSession) as retain:
        templates = retain(
            _find_common_substrings(streams, hosts)
            .groupBy("host")
            .agg(
                collect_fingerprints(_is_template("pages")).alias("template"),
                collect_fingerprints(_is_notice("pages")).alias("notices"),
            )
        )
    return KeySummary(
        hosts.rows.drop("cohorts").join(templates, "host", "left"), ["host"], "rows"
    )


def _is_template(count: str) -> Column:
    return col(count) >= greatest(col("distinct") * TEMPLATE_SHARE, lit(TEMPLATE_PAGES))


def _is_notice(count: str) -> Column:
    return col(count) >= greatest(col("distinct") * NOTICE_SHARE, lit(NOTICE_PAGES))


def _find_common_substrings(streams: DataFrame, hosts: KeySummary) -> DataFrame:
    """Return candidate template substrings with their host's ``distinct`` page count.

    ``pages`` may be an undercount, but is on the same side of both thresholds as the true count.
    """
    counts = materialize(_count_in_cohorts(hosts.attach(streams)))
    totals = counts.groupBy("host").agg(
        F.max("pages").alias("distinct"),
        F.max("slack").alias("whole_slack"),
        F.count("*").alias("reported"),
    )
    bounds = KeySummary(totals, ["host"], "reported").attach(counts)
    bounds = bounds.withColumn(
        "at_most", col("pages") + col("whole_slack") - col("slack")
    )
    bounds = materialize(
        bounds.filter(isnotnull("fingerprint") & _is_template("at_most"))
    )

    columns = ["host", "fingerprint", "pages", "distinct"]
    is_resolved = _is_template("pages") & (_is_notice("pages") == _is_notice("at_most"))
    resolved = bounds.filter(is_resolved).select(*columns)
    unresolved = bounds.filter(~is_resolved).groupBy("host", "distinct")
    unresolved = unresolved.agg(sort_array(collect_list("fingerprint")).alias("wanted"))
    unresolved = KeySummary(hosts.rows.join(unresolved, "host"), ["host"], "rows")
    if unresolved.is_empty:
        return resolved
    recounted = _count_in_cohorts(unresolved.attach(streams)).join(
        unresolved.rows, "host"
    )
    return resolved.union(recounted.select(*columns))


def _count_in_cohorts(streams: DataFrame) -> DataFrame:
    cohort = xxhash64("host", pmod(xxhash64("stream"), col("cohorts")))
    counts = map_groups(
        streams.withColumn("cohort", cohort).drop("rows", "cohorts"),
        "cohort",
        _count_frequent_substrings,
        "host string, fingerprint long, pages long, slack long",
    )
    return counts.groupBy("host", "fingerprint").agg(
        F.sum("pages").alias("pages"), F.sum("slack").alias("slack")
    )


def _tokenize_pages(batches: Batches) -> Batches:
    """Tokenize pages, deduplicating before the shuffle because duplicates hash to one cohort."""
    for batch in limit_batch_size(batches, text_bytes):
        streams = pa.array(
            [Page(html).stream for html in batch["text"].to_pylist()], pa.string()
        )
        pages = pa.table({"host": batch["host"], "stream": streams})
        yield from pages.group_by(pages.schema.names, use_threads=False).aggregate(
            []
        ).to_batches()


def _tokens(streams: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    token_lists = pc.split_pattern(pa.array(streams, pa.large_string()), " ")
    return token_lists.flatten().dictionary_encode(), lengths_to_offsets(
        token_lists.value_lengths()
    )


def _fingerprints(tokens: pa.DictionaryArray) -> np.ndarray:
    return hash_windows(hash_strings(tokens), REPEAT_TOKENS).view(np.int64)


def _count_frequent_substrings(cohort: pa.RecordBatch) -> pa.RecordBatch:
    """Count distinct pages per frequent substring, or per ``wanted`` substring if provided.

    The row with a null fingerprint holds the total page count. ``slack`` is the highest count
    below the reporting threshold.
    """
    streams = cohort["stream"].unique().to_pylist()
    tokens, offsets = _tokens(streams)
    ranks = rank_windows(tokens.indices.to_numpy(), REPEAT_TOKENS)
    page_ids = np.repeat(np.arange(len(streams)), np.diff(offsets))
    starts = np.flatnonzero(page_ids[: len(ranks)] == page_ids[REPEAT_TOKENS - 1 :])

    # After sorting, suffixes with the same leading tokens are adjacent and in page order.
    sorted_ranks, suffix_array = np.divmod(
        np.sort(ranks[starts] * len(page_ids) + starts), len(page_ids)
    )
    run_starts = np.flatnonzero(run_start_mask(sorted_ranks))
    page_counts = np.add.reduceat(
        run_start_mask(sorted_ranks, page_ids[suffix_array]), run_starts, dtype=np.int64
    )
    fingerprints = _fingerprints(tokens)[suffix_array[run_starts]]
    slack = ceil(REPORTED_SHARE * len(streams)) - 1
    if "wanted" in cohort.schema.names:
        is_reported = np.isin(fingerprints, cohort["wanted"][0].values.to_numpy())
    else:
        is_reported = page_counts > slack
    reported = pa.concat_arrays(
        [pa.array(fingerprints[is_reported]), pa.nulls(1, pa.int64())]
    )
    return pa.record_batch(
        {
            "host": pa.repeat(cohort["host"][0], len(reported)),
            "fingerprint": reported,
            "pages": np.append(page_counts[is_reported], len(streams)),
            "slack": np.full(len(reported), slack),
        }
    )


def _extract_blocks(batches: Batches) -> Batches:
    for batch in limit_batch_size(batches, text_bytes):
        pages = [Page(html) for html in batch["text"].to_pylist()]
        tokens, offsets = _tokens([page.stream for page in pages])
        fingerprints = _fingerprints(tokens)
        texts = []
        is_article = []
        for page, start, end, template, notices in zip(
            pages, offsets, offsets[1:], batch["template"], batch["notices"]
        ):
            page_fingerprints = fingerprints[
                start : max(start, end - REPEAT_TOKENS + 1)
            ]
            blocks = _select_main_blocks(
                page.blocks,
                _cumulative_coverage(page_fingerprints, template),
                _cumulative_coverage(page_fingerprints, notices),
            )
            texts.append([block.text for block in blocks])
            is_article.append(any(block.scope.declared == ARTICLE for block in blocks))
        hashes = np.array(
            [xxh3_64_intdigest(page.stream.encode()) for page in pages], np.uint64
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("page_id", "url", "host")},
                "page": hashes.view(np.int64),
                "is_article": is_article,
                "blocks": pa.array(texts, pa.list_(pa.string())),
            }
        )


def _drop_section_boilerplate(pages: DataFrame) -> DataFrame:
    """Drop ``blocks`` mostly covered by long substrings that occur on many pages of a host."""
    is_eligible = ~col("is_article") & (col("host") != "")
    substrings = _fingerprint_long_substrings(pages.filter(is_eligible))
    counts = substrings.groupBy("fingerprint").agg(
        count_distinct("page").alias("pages"), F.count("*").alias("rows")
    )
    is_common = col("pages") >= SECTION_PAGES
    # Substrings of a heavily duplicated page are not common, but are hot join keys and need salting.
    counts = counts.filter(is_common | (col("rows") > HOT_FROM_ROWS))
    frequent = KeySummary(counts, ["fingerprint"], "rows")
    if frequent.is_empty:
        return pages

    positions = collect_list(sequence("start", col("start") + SECTION_WORDS - 1))
    boilerplate = (
        frequent.attach(substrings)
        .filter(is_common)
        .groupBy("row", "block", "words")
        .agg(size(array_distinct(flatten(positions))).alias("covered"))
        .filter("2 * covered > words")
        .groupBy("row")
        .agg(collect_list("block").alias("dropped"), F.sum("words").alias("lost"))
    )
    unique_blocks = F.filter("blocks", lambda _, i: ~array_contains("dropped", i))
    # An article duplicated across many pages would otherwise be mistaken for boilerplate.
    total_words = size(split(array_join("blocks", " "), " "))
    is_duplicate = (2 * col("lost") > total_words) & (size("dropped") > 2)
    keep_all = isnull("dropped") | is_duplicate | (size("dropped") == size("blocks"))
    cleaned = pages.filter(is_eligible).join(boilerplate, "row", "left")
    cleaned = cleaned.withColumn(
        "blocks", when(keep_all, col("blocks")).otherwise(unique_blocks)
    )
    return pages.filter(~is_eligible).unionByName(cleaned.drop("dropped", "lost"))


def _fingerprint_long_substrings(pages: DataFrame) -> DataFrame:
    """Compute a host-specific ``fingerprint`` for each ``SECTION_WORDS``-word window of a block."""
    block_words = transform("blocks", lambda block: split(block, " "))
    blocks = pages.select(
        "row", "host", "page", posexplode(block_words).alias("block", "text")
    )
    blocks = blocks.withColumn("words", size("text")).filter(
        col("words") >= SECTION_WORDS
    )
    hashes = transform(
        sequence(lit(1), col("words") - SECTION_WORDS + 1),
        lambda start: xxhash64("host", F.slice("text", start, SECTION_WORDS)),
    )
    return blocks.select(
        "row",
        "page",
        "block",
        "words",
        posexplode(hashes).alias("start", "fingerprint"),
    )


def _cumulative_coverage(fingerprints: np.ndarray, common: pa.ListScalar) -> np.ndarray:
    """Return the number of tokens before each position that a ``common`` substring covers."""
    covered = np.zeros(len(fingerprints) + REPEAT_TOKENS, bool)
    if common.is_valid and len(common):
        common_hashes = common.values.to_numpy()
        nearest = common_hashes.take(
            np.searchsorted(common_hashes, fingerprints), mode="clip"
        )
        covered[
            np.flatnonzero(nearest == fingerprints)[:, None] + np.arange(REPEAT_TOKENS)
        ] = True
    return lengths_to_offsets(covered)


def _select_main_blocks(
    blocks: list[Block], template_coverage: np.ndarray, notice_coverage: np.ndarray
) -> list[Block]:
    def is_unique(block: Block) -> bool:
        coverage = (
            notice_coverage if block.scope.declared == ARTICLE else template_coverage
        )
        return (
            2 * (coverage[block.first + block.words] - coverage[block.first])
            <= block.words
        )

    content = [
        block
        for block in blocks
        if not block.is_furniture
        and (not block.mostly_links or block.scope.declared == ARTICLE)
    ]
    best_scope = max((block.scope.declared for block in content), default=UNDECLARED)
    content = [
        block
        for block in content
        if block.scope.declared == best_scope
        or (block.scope.in_headline and best_scope < ARTICLE)
    ]
    unique = list(filter(is_unique, content))
    # An article duplicated on most of a host's pages would otherwise be mistaken for the template.
    unique_words, total_words = (
        sum(block.words for block in group) for group in (unique, content)
    )
    is_duplicate = (
        2 * unique_words < total_words and len(content) - len(unique) > 2
        if best_scope == ARTICLE
        else False
    )
    return content if is_duplicate or not unique else unique
