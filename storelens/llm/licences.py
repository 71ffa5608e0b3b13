"""Licence detection using a paragraph classifier, with template matching to confirm predictions.

A multinomial logistic regression on sparse word unigrams and bigrams labels each paragraph with a
licence family or ``unknown``. It is trained on standard notices augmented with word dropout, hard
negatives and a bounded sample of corpus paragraphs. The temperature and the ``unknown`` logit
offset are calibrated on held-out examples. A prediction is confirmed only if the paragraph also
contains most n-grams of one of the family's templates. Scanning is a single pass of built-in Spark
expressions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    flatten,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from storelens.llm.columns import ColumnScope, array_literal, empty_if_null
from storelens.llm.licence_notices import (
    CITATION_TEMPLATES,
    FAMILIES,
    HARD_NEGATIVES,
    LicenceFamily,
)
from storelens.sources.scratch import staged

UNKNOWN = "unknown"
# Augmentation: copies per notice, copies left intact, and word dropout percentage for the rest.
COPIES, INTACT_COPIES, LOST_WORD_PCT = 6, 3, 8
FRAGMENT_WORDS = 9
HELD_OUT_FOLDS = 5
TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_OFFSETS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)

# A line break ends a paragraph unless it falls in the middle of a sentence.
_PARAGRAPH_END_PATTERN = r"\n(?<![\p{L}\p{N},;]\r?\n)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class LicenceModel:
    """Classifier coefficients and template n-grams per class. The first class is ``UNKNOWN``."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]

    def logits(self, features: Column) -> Column:
        """Compute the logit of each class."""
        weights = array_literal(self.weights, "map<string, array<double>>")
        add_weights = lambda acc, ngram: zip_with(
            acc, weights[ngram], lambda a, b: a + b
        )
        return aggregate(
            features, array_literal(self.intercepts, "array<double>"), add_weights
        )

    def likeness(self, features: Column, label: Column) -> Column:
        """Return the highest n-gram containment of the class's templates in ``features``."""
        templates = array_literal(self.templates, "array<array<array<string>>>")[label]
        return _best_containment(templates, features)


def fit_licence_model(
    docs: DataFrame,
    text_col: str = "text",
    families: Mapping[str, LicenceFamily] = FAMILIES,
    max_background: int = 1000,
) -> LicenceModel:
    """Train and calibrate the classifier.

    One paragraph from each of up to ``max_background`` hash-sampled documents is used as a negative
    example, unless it resembles a template. ``docs`` may be empty. The vocabulary is built from the
    notices, so model size does not depend on the corpus.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    template_texts = [
        (),
        *((*family.names, *family.sentences) for family in families.values()),
    ]
    notices = [HARD_NEGATIVES, *map(_generate_notices, families.values())]
    templates = [[] for _ in classes]
    for label, ngrams in _with_ngrams(
        _build_labelled_examples(spark, template_texts)
    ).collect():
        templates[label].append(sorted(set(ngrams)))
    augmented_df = _with_ngrams(
        _augment_with_word_dropout(_build_labelled_examples(spark, notices))
    )
    ngrams_df = _with_ngrams(_build_labelled_examples(spark, notices)).select(
        explode("ngrams").alias("ngram")
    )
    # Spark map lookups are linear scans, so put the most frequent n-grams first.
    ngram_counts = ngrams_df.groupBy("ngram").count().collect()
    vocabulary = [
        ngram for ngram, _ in sorted(ngram_counts, key=lambda row: (-row[1], row[0]))
    ]

    examples = augmented_df.union(
        _sample_background(docs, text_col, max_background, templates)
    ).select(
        "label",
        expr(_in_vocabulary_sql("ngrams", vocabulary)).alias("ngrams"),
        (xxhash64("ngrams", "copy") % HELD_OUT_FOLDS == 0).alias("held_out"),
    )
    with staged(
        examples.repartition(1).sortWithinPartitions(*examples.columns)
    ) as examples:
        vectoriser = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features"
        )
        lr = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30)
        lr_model = lr.fit(vectoriser.transform(examples.filter("NOT held_out")))
        weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
        model = LicenceModel(
            classes, lr_model.interceptVector.toArray().tolist(), weights, templates
        )
        return calibrate_model(model, examples.filter("held_out"))


def calibrate_model(model: LicenceModel, held_out_df: DataFrame) -> LicenceModel:
    """Apply the temperature and ``UNKNOWN`` offset from the grid that minimise held-out log loss."""
    grid = array_literal(
        list(product(TEMPERATURES, UNKNOWN_OFFSETS)), "array<array<double>>"
    )
    params = col("setting")
    adjust_logit = lambda logit, idx: logit / params[0] + when(
        idx == 0, params[1]
    ).otherwise(0)
    losses_df = (
        held_out_df.select("label", model.logits(col("ngrams")).alias("logits"))
        .withColumn("setting", explode(grid))
        .withColumn("logits", transform("logits", adjust_logit))
        .groupBy("setting")
        .agg(F.sum(_log_sum_exp(col("logits")) - expr("logits[label]")).alias("loss"))
    )
    temperature, offset = min((row.loss, row.setting) for row in losses_df.collect())[1]
    scale_logits = lambda logits: [round(logit / temperature, 4) for logit in logits]
    intercepts = scale_logits(model.intercepts)
    intercepts[0] += offset
    weights = {ngram: scale_logits(logits) for ngram, logits in model.weights.items()}
    return replace(model, intercepts=intercepts, weights=weights)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    text_col: str = "text",
    min_probability: float = 0.5,
    min_containment: float = 0.7,
) -> DataFrame:
    """Classify every paragraph of each document and add the following columns.

    findings   paragraphs assigned a family with at least ``min_probability``: zero-based index,
               family, probability, template containment (``likeness``) and a ``confirmed`` flag
    licences   sorted, distinct confirmed families
    licence    most probable confirmed family (earliest paragraph on ties); ``unknown`` if none

    Null or empty text has no findings. Each row is scanned independently and in full, so duplicate
    rows get identical results. Empty input returns an empty DataFrame.
    """
    scope = ColumnScope(
        docs,
        paragraphs=split(
            _normalise_text(empty_if_null(text_col)), _PARAGRAPH_END_PATTERN
        ),
    )

    def build_finding(logits: Column, idx: Column) -> Column:
        max_logit = array_max(logits)
        label = array_position(logits, max_logit).cast("int") - 1
        containment = model.likeness(col("features")[idx], label)
        finding = struct(
            idx.alias("paragraph"),
            lit(model.classes)[label].alias("family"),
            exp(max_logit - _log_sum_exp(logits)).alias("probability"),
            containment.alias("likeness"),
            (containment >= min_containment).alias("confirmed"),
        )
        return when(max_logit > logits[0], finding)

    meets_threshold = lambda finding: finding["probability"] >= min_probability
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    probs = confirmed["probability"]
    best_finding = get(
        confirmed, array_position(probs, array_max(probs)).cast("int") - 1
    )
    features = expr(
        f"transform(ngrams, each -> {_in_vocabulary_sql('each', model.weights)})"
    )
    scanned_df = (
        scope.rows.withColumn("words", transform("paragraphs", _words))
        .withColumn("ngrams", transform("words", _ngrams))
        .withColumn("features", features)
        .withColumn("logits", transform("features", model.logits))
        .withColumn(
            "findings", F.filter(transform("logits", build_finding), meets_threshold)
        )
        .withColumn("licences", sort_array(array_distinct(confirmed["family"])))
        .withColumn("licence", coalesce(best_finding["family"], lit(UNKNOWN)))
    )
    return scope.finish(scanned_df, "licence", "licences", "findings")


def _normalise_text(text: Column) -> Column:
    return F.replace(lower(text), lit("licenc"), lit("licens"))


def _words(paragraph: Column) -> Column:
    return regexp_extract_all(paragraph, lit(_WORD_PATTERN), 0)


def _ngrams(words: Column) -> Column:
    """Return unigrams and bigrams, with a trailing null because the last word has no successor."""
    to_bigram = lambda first, second: concat(first, lit(" "), second)
    return concat(words, zip_with(words, F.slice(words, 2, size(words)), to_bigram))


def _in_vocabulary_sql(ngrams_col: str, vocabulary: Iterable[str]) -> str:
    """Build SQL that selects the distinct in-vocabulary n-grams.

    Vocabulary entries contain no quotes, so they need no escaping.
    """
    in_list = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    return f"array_distinct(filter({ngrams_col}, ngram -> ngram IN ({in_list})))"


def _best_containment(templates: Column, ngrams: Column) -> Column:
    containment = lambda template: size(array_intersect(template, ngrams)) / size(
        template
    )
    return array_max(transform(templates, containment))


def _log_sum_exp(logits: Column) -> Column:
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit))
    )


def _generate_notices(family: LicenceFamily) -> list[str]:
    """Generate all citation/name/version combinations, plus full sentences and their fragments."""
    combinations = product(CITATION_TEMPLATES, family.names, ("", *family.versions))
    fragments = [
        " ".join(words[start : start + FRAGMENT_WORDS])
        for words in map(str.split, family.sentences)
        for start in range(len(words) - FRAGMENT_WORDS + 1)
    ]
    citations = [
        citation.format(f"{name} {version}") for citation, name, version in combinations
    ]
    return [*citations, *family.sentences * len(CITATION_TEMPLATES), *fragments]


def _build_labelled_examples(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    exploded = posexplode(array_literal(texts_by_class, "array<array<string>>")).alias(
        "label", "texts"
    )
    texts_df = (
        spark.range(0, 1, 1, 1)
        .select(exploded)
        .select("label", explode("texts").alias("text"))
    )
    return texts_df.select("label", _words(_normalise_text(col("text"))).alias("words"))


def _with_ngrams(df: DataFrame) -> DataFrame:
    return df.withColumn("ngrams", array_compact(_ngrams(col("words")))).drop("words")


def _augment_with_word_dropout(notices_df: DataFrame) -> DataFrame:
    def should_keep_word(word: Column, idx: Column) -> Column:
        hash_bucket = pmod(xxhash64("words", "copy", idx), lit(100))
        return (col("copy") <= INTACT_COPIES) | (hash_bucket >= LOST_WORD_PCT)

    copies_df = notices_df.withColumn("copy", explode(sequence(lit(1), lit(COPIES))))
    return copies_df.withColumn("words", F.filter("words", should_keep_word))


def _sample_background(
    docs: DataFrame, text_col: str, sample_size: int, templates: list
) -> DataFrame:
    """Sample corpus paragraphs as ``UNKNOWN`` examples, excluding any that resemble a template."""
    sample_key = shiftrightunsigned(xxhash64("text"), 1) / 2.0**63
    # Pre-filter so that every partition does not send its own top N texts to a single task.
    candidates_df = docs.select(empty_if_null(text_col).alias("text")).filter(
        sample_key * docs.count() < sample_size
    )
    sample_df = candidates_df.distinct().orderBy(sample_key).limit(sample_size)
    paragraphs_df = sample_df.select(
        split(_normalise_text(col("text")), _PARAGRAPH_END_PATTERN).alias("all")
    )
    paragraph = col("all")[pmod(F.hash("all"), size("all"))]
    examples = paragraphs_df.select(
        lit(0).alias("label"), _words(paragraph).alias("words"), lit(0)
    )
    all_templates = flatten(array_literal(templates, "array<array<array<string>>>"))
    return _with_ngrams(examples).filter(
        _best_containment(all_templates, col("ngrams")) <= 0.5
    )
