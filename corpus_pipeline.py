"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates, near duplicates and benchmark-contaminated documents, in
that order, then tokenises and packs the rest. Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage processes texts without truncation and returns an empty result for empty input. All but
the last preserve the input columns, whatever their names, and read only ``doc_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.corpus import read_table
from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.exact_dedup import drop_copies
from foldwise.llm.jaccard_join import drop_near_duplicates
from foldwise.llm.queries import sequence_layout, toxicity_model
from foldwise.llm.worker_memory import small_batches
from foldwise.sources.outputs import OutputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels scores above 0.5 for toxicity.

    Null text is scored as empty text. Rows with the same id, including null, are kept or dropped
    together. If there are no labels, nothing is dropped.
    """
    with small_batches(spark):
        return toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id.

    Null and empty texts compare equal. Duplicate rows collapse to one, and null ids sort last.
    """
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Rows with no words or a null id never match and are kept. Rows with the same id are kept or
    dropped together.
    """
    with small_batches(spark):
        return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams.

    Null and empty texts are never contaminated, and an empty benchmark drops nothing. Rows with the
    same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4,096 tokens.

    Null or empty text yields only the end-of-text token. Null ids and duplicate rows are packed
    like any other row, and chunks of equal length are ordered by id.
    """
    with small_batches(spark):
        return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back as the next stage's input.
    """
    outputs = OutputFolder.for_job(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
