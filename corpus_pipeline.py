"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory with the
``documents`` and ``labels`` tables, and consumes the full output of the previous stage. All but the
last preserve the input columns. Null and empty texts are dropped in the first stage and duplicate
rows in the third. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from storelens.llm import mixing, pieces, recipe, simhash
from storelens.llm.columns import ColumnScope
from storelens.sources.scratch import write_scratch_table
from storelens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted documents."""
    scope = _isolate_inputs(docs, "doc_id", "text")
    return scope.finish(
        recipe.run_quality_rules(spark, scope.rows, sf_dir).filter("kept")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as an empty string."""
    scope = _isolate_inputs(docs, "text")
    scored = recipe.run_quality_classifier(spark, scope.rows, sf_dir)
    return scope.finish(scored.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, drop or truncate documents so that each source meets its target word count."""
    scope = _isolate_inputs(docs, "doc_id", "text", "source")
    passthrough_cols = [scope.aside(name) for name in docs.columns]
    plan = recipe.plan_source_mix(scope.rows, keep=[*passthrough_cols, "source"])
    mixed = scope.finish(mixing.materialise_mix(plan, scope.aside("text")))
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return mixed.withColumns(length_cols)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row of the mix, including duplicates, and check the decoding round trip."""
    return pieces.encode(docs, pieces.Vocabulary(), keep=["doc_id", "source"])


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def _isolate_inputs(docs: DataFrame, *input_cols: str) -> ColumnScope:
    """Expose only ``input_cols`` to an operator, so its output cannot overwrite other columns."""
    return ColumnScope(docs, **{name: col(name) for name in input_cols})
