"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    size,
    transform,
)

from foldwise.llm.corpus import assign_fold, read_table
from foldwise.llm.decontamination import find_contamination, remove_spans
from foldwise.llm.exact_dedup import find_copies, sha256
from foldwise.llm.hard_negatives import mine_hard_negatives
from foldwise.llm.html_extraction import extract_main_text
from foldwise.llm.jaccard_join import find_similarity_classes
from foldwise.llm.language_id import fit_language_filters
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.lm_scoring import score_documents
from foldwise.llm.packing import pack_pieces, pack_sequences
from foldwise.llm.secret_scan import BASE_PATTERNS, LIVE, scan_secrets, spans_to_mask
from foldwise.llm.source_divergence import audit_sources
from foldwise.llm.starter_urls import starter_urls
from foldwise.llm.tokens import token_pieces
from foldwise.llm.toxicity import ToxicityModel, fit_toxicity
from foldwise.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_template_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over 3-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_similarity_classes(docs_df, 3, Fraction(9, 10), count_links=False)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    duplicates_df = find_copies(read_table(spark, data_dir, "documents"))
    return duplicates_df.withColumnRenamed("digest", "text_sha256")


def toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_toxicity(docs_df, labels_df.filter(assign_fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and predicted label for each document."""
    docs_df = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = toxicity_model(docs_df, data_dir).score(docs_df)
    return scores_df.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), "score", predicted
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that each document names or quotes, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def _tokenise_into_pieces(docs_df: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_pieces(docs_df, path, SEQUENCE_TOKENS, END_ID)


def sequence_layout(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the 4,096-token sequences and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    pieces_df = _tokenise_into_pieces(docs_df, tokenizer_dir)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split all documents into pieces and assign the pieces to training sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 token ids, each listing its pieces."""
    pieces_df = _tokenise_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_sequences(pieces_df, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 90% of the corpus."""
    held_out = assign_fold(10) == 0
    scores_df = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of 75% of the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    languages_df = fit_language_filters(docs_df.filter(~held_out)).identify(docs_df)
    return languages_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarise matched items."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def decontaminated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the spans of each document that share a word 13-gram with a benchmark item."""
    return remove_spans(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def url_verdicts(pages_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model fitted on ``labelled_df``.

    ``labelled_df`` has the columns ``url`` and ``verdict``, which is "allow" or "block".
    """
    return classify_urls(pages_df, fit_url_model(labelled_df), URL_RULES)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model fitted on starter URLs."""
    return url_verdicts(read_table(spark, data_dir, "pages"), starter_urls(spark))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its top 200 overused terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def training_triples(embeddings_df: DataFrame) -> DataFrame:
    """Mine ten hard negatives from all rows for each of five positives per anchor (1% of rows)."""
    return mine_hard_negatives(embeddings_df, col("vec_id") % 100 == 0)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``training_triples`` on the embeddings table."""
    return training_triples(read_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("masked", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    findings_df = scan_secrets(
        read_table(spark, data_dir, "documents"), col("doc_id"), col("source")
    )
    return findings_df.withColumn("masked", spans_to_mask(col("findings"))).select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_PATTERNS),
        sha256(format_spans(F.filter("masked", lambda span: span.kind != LIVE))).alias(
            "base_sha256"
        ),
        format_spans(col("masked")).alias("spans"),
        count_spans(LIVE),
    )
