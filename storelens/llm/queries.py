"""Predefined ``query(spark, data_dir)`` functions that run each operator on a corpus directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality (1 is good), for a subset of the documents
embeddings     vec_id, embedding
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, regexp_replace

from storelens.llm import (
    knn,
    language_model,
    licences,
    pieces,
    quality_rules,
    recipe,
    simhash,
    urls,
)
from storelens.llm.columns import fold
from storelens.sources.scratch import work_folder
from storelens.sources.tables import read_table

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)
# Weak labels for bad pages: spam words in the URL, or a high share of noise characters in the HTML.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
NOISE, MAX_NOISE_SHARE = "[#*$%|!]+", 0.05


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, or ``unknown``, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licences.scan_licences(docs, licences.fit_licence_model(docs))
    return scanned.select("doc_id", "licence", "licences", "findings")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = recipe.plan_source_mix(docs, keep=["doc_id", "source"])
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents")
    return recipe.run_quality_rules(spark, docs, data_dir).select(
        "doc_id", *quality_rules.RESULT_COLUMNS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantised inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", knn.quantise_vector("embedding").alias("vector")
    )
    return knn.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to its path template.

    The corpus has no page labels, so the templates are learnt from weak spam and noise labels.
    """
    pages = read_table(spark, data_dir, "pages")
    is_spam = col("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    is_noisy = length(regexp_replace("html", NOISE, "")) < (
        1 - MAX_NOISE_SHARE
    ) * length("html")
    classified = urls.classify_urls(
        pages, urls.learn_templates(pages, is_spam | is_noisy), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scores = language_model.train_and_score(
        docs, work_folder(spark, "model"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, and whether its label was held out."""
    scored = recipe.run_quality_classifier(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select(
        "doc_id", recipe.is_label_held_out().alias("held_out"), "score", "predicted"
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check."""
    return pieces.encode(read_table(spark, data_dir, "documents"), pieces.Vocabulary())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its near-duplicate group's minimum id and size."""
    docs = read_table(spark, data_dir, "documents")
    fingerprinted = simhash.with_fingerprints(docs).select("doc_id", "fingerprint")
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = simhash.with_near_duplicate_groups(fingerprinted)
    return groups.select("doc_id", hex_fingerprint, "component_id", "group_size")
