"""Production operator settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.llm import mixing
from storelens.llm.columns import fold
from storelens.llm.quality_classifier import fit_quality_model, score_quality
from storelens.llm.quality_rules import fit_log_ratio_model, evaluate_quality_rules
from storelens.operators.joins import flag_known_keys
from storelens.sources.scratch import write_scratch_table
from storelens.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def run_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Run the quality rules on ``docs``, treating those labelled good in ``data_dir`` as trusted."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    flagged = flag_known_keys(
        docs.select("doc_id", "text"), positive_labels, "doc_id", "trusted"
    )
    return evaluate_quality_rules(docs, fit_log_ratio_model(flagged, col("trusted")))


def is_label_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return fold("doc_id", 5) == 0


def run_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train the quality classifier and score ``docs``.

    Trains on the raw documents in ``data_dir``, as upstream filtering leaves few negative examples.
    """
    train_labels = read_table(spark, data_dir, "labels").filter(~is_label_held_out())
    return score_quality(
        docs, fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)
    )


def plan_source_mix(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and the number of words each document contributes to the mix.

    ``keep`` must include the source column.
    """
    doc_sizes = write_scratch_table(
        mixing.with_sizes(docs).select(*keep, "size", "draw", "lot"), "sized"
    )
    weighted_sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.mix_to_targets(
        doc_sizes,
        mixing.compute_source_targets(weighted_sources, MIX_VOLUME, MAX_EPOCHS),
    )
