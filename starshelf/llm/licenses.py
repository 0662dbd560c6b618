"""Detect license statements with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over sparse word unigrams and bigrams scores every paragraph for
each license family and for ``unknown``. Its probabilities are calibrated on held-out examples. A
prediction is confirmed if the paragraph also contains most of one of that family's templates. The
model is embedded in the query plan as literals, so the scan is Spark SQL with no join or shuffle.
"""

import json
import re
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starshelf.functions.columns import let
from starshelf.llm.corpus import read_table, text_or_empty
from starshelf.llm.license_templates import (
    NAME_SUFFIXES,
    FAMILIES,
    HARD_NEGATIVES,
    TEMPLATES,
    UNKNOWN,
    extract_ngrams,
)
from starshelf.sources.scratch import materialize

SAMPLE_PARAGRAPHS = 1_000
MIN_SIMILARITY = 0.7

_HOLDOUT_MODULUS = 5
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]

# The vocabulary is ordered by descending frequency because Spark map lookups are linear scans.
_REFERENCE_TEXTS = [*(template.text for template in TEMPLATES), *HARD_NEGATIVES]
_VOCABULARY = [
    ngram
    for ngram, _ in Counter(
        g for t in _REFERENCE_TEXTS for g in extract_ngrams(t)
    ).most_common()
]
_KNOWN_WORDS = [ngram for ngram in _VOCABULARY if " " not in ngram]
# Maximum number of words a template can span on either side of a paragraph break.
_MAX_TEMPLATE_WORDS = max(
    len(re.findall("[a-z0-9]+", template.text.lower())) for template in TEMPLATES
)


@dataclass(frozen=True)
class LicenseModel:
    """Per-n-gram weights and the intercepts, each with one value per class in ``FAMILIES``."""

    weights: dict[str, list[float]]
    intercepts: list[float]

    @classmethod
    def train(
        cls, docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS
    ) -> "LicenseModel":
        """Fit on template variants, with up to ``sample_paragraphs`` negatives from ``docs``."""
        examples = materialize(_build_labeled_examples(docs, sample_paragraphs))
        is_held_out = pmod("lot", lit(_HOLDOUT_MODULUS)) == 0
        vectorizer = CountVectorizerModel.from_vocabulary(
            _VOCABULARY, "grams", "features"
        )
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        fitted = regression.fit(
            vectorizer.transform(examples.filter(~is_held_out).coalesce(1))
        )
        weights = dict(zip(_VOCABULARY, fitted.coefficientMatrix.toArray().T.tolist()))
        return cls(weights, fitted.interceptVector.toArray().tolist())._calibrated(
            examples.filter(is_held_out)
        )

    def logits(self, ngrams: Column) -> Column:
        """Compute each family's logit for an array of in-vocabulary n-grams."""
        rounded = {
            ngram: [round(w, 3) for w in row] for ngram, row in self.weights.items()
        }
        weights = _json_literal(rounded, "map<string, array<double>>")
        return aggregate(
            ngrams,
            _json_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(
                acc, element_at(weights, ngram), lambda a, b: a + b
            ),
        )

    def _calibrated(self, held_out: DataFrame) -> "LicenseModel":
        """Return a copy using the temperature and ``unknown`` offset that minimize log loss."""
        scored = materialize(
            held_out.select("label", self.logits(col("grams")).alias("logits"))
        )
        trials = scored.withColumn("temperature", explode(lit(_TEMPERATURES)))
        trials = trials.withColumn("offset", explode(lit(_UNKNOWN_OFFSETS)))
        adjusted = expr(
            "transform(logits, (x, i) -> (x + if(i = 0, offset, 0)) / temperature)"
        )
        loss = -log(get(_softmax(adjusted), "label") + 1e-12)
        losses = trials.groupBy("temperature", "offset").agg(avg(loss).alias("loss"))
        temperature, offset, _ = losses.orderBy("loss", "temperature", "offset").first()

        intercepts = [self.intercepts[0] + offset, *self.intercepts[1:]]
        return replace(
            self,
            weights={
                ngram: [w / temperature for w in row]
                for ngram, row in self.weights.items()
            },
            intercepts=[intercept / temperature for intercept in intercepts],
        )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, ``license``, all confirmed ``families`` and ``findings`` for each row.

    A finding is a zero-indexed paragraph whose most probable class is not ``unknown``. It holds
    the predicted ``family``, its ``probability``, the ``similarity`` to the family's closest
    template and a ``confirmed`` flag based on that similarity. ``families`` is ordered most
    restrictive first, and ``license`` is its first entry or ``unknown``. Null text is treated as
    empty, and there is no text length limit. Duplicate rows and rows with null ids are preserved.
    Other columns are ignored.

    A statement can span any number of breaks, but not a paragraph without words. If confirmed, it
    is reported as one finding that starts at ``paragraph`` and ends at ``last``.
    """

    def classify_passage(passage: Column) -> Column:
        def build_finding(ngrams: Column, logits: Column) -> Column:
            family = get(lit(FAMILIES), array_position(logits, array_max(logits)) - 1)
            finding = let(
                let(family, lambda name: _template_similarity(ngrams, name)),
                lambda similarity: struct(
                    passage["first"].alias("paragraph"),
                    passage["last"].alias("last"),
                    family.alias("family"),
                    F.round(array_max(_softmax(logits)), 3).alias("probability"),
                    F.round(similarity, 3).alias("similarity"),
                    (similarity >= MIN_SIMILARITY).alias("confirmed"),
                ),
            )
            return when(array_max(logits) > logits[0], finding)

        return let(
            _extract_known_ngrams(passage["words"]),
            lambda ngrams: let(
                model.logits(ngrams), lambda logits: build_finding(ngrams, logits)
            ),
        )

    passages = let(
        transform(split(text_or_empty(), paragraph_break), _extract_words),
        _candidate_passages,
    )
    predictions = F.filter(
        transform(passages, classify_passage), lambda finding: finding.isNotNull()
    )
    findings = let(predictions, _deduplicate_findings)
    # Emit the findings through a generator so that a downstream filter does not recompute them.
    scanned = docs.select("doc_id", explode(array(findings)).alias("findings"))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    families = array_intersect(lit(FAMILIES), confirmed)
    return scanned.select(
        "doc_id",
        coalesce(get(families, 0), lit(UNKNOWN)).alias("license"),
        families.alias("families"),
        "findings",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family of every document, with supporting evidence."""
    docs = read_table(spark, data_dir, "documents")
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    evidence = get(
        F.filter(confirmed, lambda finding: finding["family"] == col("license")), 0
    )
    return scan_licenses(docs, LicenseModel.train(docs)).select(
        "doc_id",
        "license",
        array_join("families", ",").alias("families"),
        size("findings").alias("n_predicted"),
        size(confirmed).alias("n_confirmed"),
        *(
            evidence[name].alias(name)
            for name in ("paragraph", "probability", "similarity")
        ),
    )


def _json_literal(value, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _extract_words(text: Column) -> Column:
    normalized = F.replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}0-9]+"), 0)


def _candidate_passages(lines: Column) -> Column:
    """Return the ``words`` of each line and of each multiline span that could hold a statement."""

    def make_passage(first: Column, last: Column, words: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"), words.alias("words"))

    def build_multiline_spans(tail: Column, index: Column) -> Column:
        def extend(spans: Column, line: Column) -> Column:
            longest = element_at(spans, -1)
            remaining = size(tail) + _MAX_TEMPLATE_WORDS - size(longest["words"])
            words = concat(longest["words"], F.slice(line, 1, remaining))
            extended = concat(
                spans, array(make_passage(index, longest["last"] + 1, words))
            )
            return when(remaining > 0, extended).otherwise(spans)

        next_lines = F.slice(lines, index + 2, _MAX_TEMPLATE_WORDS)
        first_blank = array_position(
            concat(transform(next_lines, size), array(lit(0))), 0
        )
        initial = array(make_passage(index, index, tail))
        initial = initial.cast(
            "array<struct<first: int, last: int, words: array<string>>>"
        )
        spans = aggregate(
            F.slice(next_lines, 1, (first_blank - 1).cast("int")), initial, extend
        )
        has_known_word = exists(tail, lambda word: word.isin(_KNOWN_WORDS))
        return when(has_known_word, F.slice(spans, 2, _MAX_TEMPLATE_WORDS)).otherwise(
            array()
        )

    def build_line_passages(line: Column, index: Column) -> Column:
        tail = F.slice(
            line,
            greatest(size(line) - _MAX_TEMPLATE_WORDS + 1, lit(1)),
            _MAX_TEMPLATE_WORDS,
        )
        return concat(
            array(make_passage(index, index, line)),
            let(tail, lambda tail: build_multiline_spans(tail, index)),
        )

    return flatten(transform(lines, build_line_passages))


def _deduplicate_findings(predictions: Column) -> Column:
    """Keep all single-line findings and the minimal confirmed multiline findings.

    A finding is minimal if it contains no other confirmed finding of the same family.
    """

    def with_sort_key(finding: Column) -> Column:
        return struct(
            finding["family"],
            finding["last"],
            -finding["paragraph"],
            finding.alias("found"),
        )

    def append_if_minimal(acc: Column, finding: Column) -> Column:
        previous = get(acc, size(acc) - 1)
        is_redundant = (previous["family"] == finding["family"]) & (
            previous["paragraph"] >= finding["paragraph"]
        )
        return when(is_redundant, acc).otherwise(concat(acc, array(finding)))

    def is_multiline(finding: Column) -> Column:
        return finding["last"] > finding["paragraph"]

    confirmed = F.filter(predictions, lambda finding: finding["confirmed"])
    ordered = sort_array(transform(confirmed, with_sort_key))["found"]
    minimal = aggregate(ordered, F.slice(predictions, 1, 0), append_if_minimal)
    single_line = F.filter(predictions, lambda finding: ~is_multiline(finding))
    return sort_array(concat(single_line, F.filter(minimal, is_multiline)))


def _extract_known_ngrams(words: Column) -> Column:
    """Return the distinct in-vocabulary n-grams. A known bigram always starts with a known word."""
    known_bigrams = [ngram for ngram in _VOCABULARY if " " in ngram]

    def build_ngrams(words: Column, positions: Column) -> Column:
        unigrams = transform(positions, lambda i: get(words, i))
        bigrams = zip_with(
            unigrams, positions, lambda word, i: concat_ws(" ", word, get(words, i + 1))
        )
        return array_union(
            unigrams, F.filter(bigrams, lambda bigram: bigram.isin(known_bigrams))
        )

    def extract_from_words(words: Column) -> Column:
        positions = sequence(lit(0), size(words))
        known_positions = F.filter(
            positions, lambda i: get(words, i).isin(_KNOWN_WORDS)
        )
        return let(known_positions, lambda positions: build_ngrams(words, positions))

    return let(words, extract_from_words)


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return transform(exp_logits, lambda value: value / total)

    def exponentiate(logits: Column) -> Column:
        return transform(logits, lambda logit: exp(logit - array_max(logits)))

    return let(let(logits, exponentiate), normalize)


def _templates_literal() -> Column:
    records = [
        {"family": family, "grams": extract_ngrams(text), "name": extract_ngrams(name)}
        for family, text, name in TEMPLATES
    ]
    return _json_literal(
        records,
        "array<struct<family: string, grams: array<string>, name: array<string>>>",
    )


def _template_similarity(ngrams: Column, family: Column | None = None) -> Column:
    """Return the highest fraction of any template's n-grams present, optionally for one family."""
    templates = _templates_literal()
    if family is not None:
        templates = F.filter(templates, lambda template: template["family"] == family)

    def score_template(template: Column) -> Column:
        containment = size(array_intersect(template["grams"], ngrams)) / size(
            template["grams"]
        )
        has_name = forall(template["name"], lambda ngram: array_contains(ngrams, ngram))
        return when(has_name, containment).otherwise(0.0)

    return array_max(transform(templates, score_template))


def _build_labeled_examples(docs: DataFrame, sample_paragraphs: int) -> DataFrame:
    """Build labeled n-gram sets, each with a ``lot`` hash used for the train/holdout split."""
    seed_examples = [
        *(
            {"label": FAMILIES.index(family), "text": text}
            for family, text, _ in TEMPLATES
        ),
        *({"label": 0, "text": text} for text in HARD_NEGATIVES),
    ]
    suffix = get(lit(NAME_SUFFIXES), col("id").cast("int"))
    variants = (
        docs.sparkSession.range(0, len(NAME_SUFFIXES) + 1, numPartitions=1)
        .select(
            "id",
            inline(
                _json_literal(seed_examples, "array<struct<label: int, text: string>>")
            ),
        )
        .withColumns(
            {"lot": xxhash64("id", "text"), "text": concat_ws(" ", "text", suffix)}
        )
    )
    # Variants with reversed word order are negatives; the rest are augmented with word dropout.
    is_reversed = col("id") == len(NAME_SUFFIXES)
    words = _extract_words(col("text"))
    augmented_words = F.filter(
        words, lambda _, i: pmod(xxhash64("lot", i), lit(16)) > 0
    )
    variants = variants.select(
        when(is_reversed, 0).otherwise(col("label")).alias("label"),
        "lot",
        when(is_reversed, reverse(words)).otherwise(augmented_words).alias("words"),
    )

    text_hash = xxhash64(text_or_empty())
    paragraphs = split(text_or_empty(), "\n")
    sample_modulus = max(1, docs.count() // max(1, sample_paragraphs))
    paragraph = get(paragraphs, pmod(F.hash(text_hash), size(paragraphs)))
    sampled = docs.select(text_hash.alias("lot"), paragraph.alias("text"))
    sampled = (
        sampled.filter(pmod("lot", lit(sample_modulus)) == 0)
        .orderBy("lot")
        .limit(sample_paragraphs)
    )
    examples = variants.unionByName(
        sampled.select("lot", words.alias("words")), allowMissingColumns=True
    )
    examples = materialize(
        examples.select(
            "label", "lot", _extract_known_ngrams(col("words")).alias("grams")
        )
    )

    # Each sampled paragraph that matches no template yields two examples: a negative on its own,
    # and a positive when combined with a template.
    negatives = examples.filter(
        col("label").isNull() & (_template_similarity(col("grams")) < MIN_SIMILARITY)
    )
    template = get(_templates_literal(), pmod(F.hash("lot"), lit(len(TEMPLATES))))
    example_pair = array(
        struct(lit(0).alias("label"), "lot", "grams"),
        struct(
            (array_position(lit(FAMILIES), template["family"]) - 1)
            .cast("int")
            .alias("label"),
            "lot",
            array_union("grams", template["grams"]).alias("grams"),
        ),
    )
    return examples.filter(col("label").isNotNull()).union(
        negatives.select(inline(example_pair))
    )
