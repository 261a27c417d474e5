"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

There is no built-in word list. The lexicon is learned from the labels, so it covers the languages
in the labelled data: it contains the words and stems that occur mostly in toxic documents. Training
features are computed out of fold to avoid target leakage, so lexicon matches are as noisy in
training as on unseen documents. One fold is held out from tree training for calibration.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    sqrt,
    when,
)

from foldwise.functions.arrow import extend_schema, from_matrix
from foldwise.functions.seeded import random_bits
from foldwise.llm.corpus import select_texts, exclude_by_ids
from foldwise.llm.counting import count_keys
from foldwise.llm.toxicity_features import TextBatch
from foldwise.llm.words import Words, distinct_per_segment, text_chunks, to_utf8
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import cached, materialize, get_parallelism

_FOLDS = 5

# A term qualifies for a tier if the lower confidence bound on the toxic rate of its documents is
# at least this fraction of the way from the base rate to 1.
_TIER_LIFTS = np.array([0.25, 0.4, 0.6])
_CONFIDENCE_Z = 2.5

_TRAINING_PARTITIONS = 2


@dataclass(frozen=True)
class Lexicon:
    """Term hashes and their tiers. Tier column f excludes fold f; the last uses all folds."""

    terms: np.ndarray
    tiers: np.ndarray

    def with_features(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``features`` vector, using the lexicon for the row's ``fold``."""
        lexicon_bc = texts.sparkSession.sparkContext.broadcast(
            (pd.Index(self.terms), np.pad(self.tiers, [(0, 1), (0, 0)]))
        )

        def extract_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                batch = TextBatch(to_utf8(chunk["text"]))
                features = from_matrix(
                    batch.features(*lexicon_bc.value, chunk["fold"].to_numpy())
                )
                yield chunk.drop_columns("text").append_column("features", features)

        schema = extend_schema(texts.drop("text"), "features array<double>")
        features_df = texts.mapInArrow(extract_features, schema)
        return features_df.withColumn("features", array_to_vector("features"))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model.

    Only ``base_rate`` is set unless the training and calibration splits each contain both classes,
    which requires a few labelled examples per class.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (toxicity probability) in one scan without a shuffle.

        Null text is scored as empty, and long text is not truncated. Null ids and duplicate rows
        are preserved, other columns are ignored, and empty input produces empty output.
        """
        if self.trees is None:
            return docs.select("doc_id", lit(self.base_rate).alias("score"))
        input_df = self.lexicon.with_features(
            select_texts(docs, lit(_FOLDS).alias("fold"))
        )
        return self.calibration.transform(self.trees.transform(input_df)).select(
            "doc_id", "score"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Remove the documents that score at or above ``threshold``.

        Rows with the same id are kept or dropped together.
        """
        return exclude_by_ids(docs, self.score(docs).where(col("score") >= threshold))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    n_trees: int = 16,
    max_depth: int = 3,
    seed: int = 1,
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a seeded sample of at most ``max_labelled`` labels, and the lexicon keeps every
    term that qualifies for a tier. Exact duplicates and most near-duplicates are removed from the
    sample to prevent leakage across folds. Null ids and labels are ignored, and a document with
    multiple labels is toxic if any of them is 1.
    """
    with cached(_sample_labelled_docs(docs, labels, max_labelled, seed)) as sample_df:
        count_rows = sample_df.groupBy("fold", "label").count().collect()
        counts = {(fold, label): n for fold, label, n in count_rows}
        base_rate = sum(n * label for (_, label), n in counts.items()) / max(
            sum(counts.values()), 1
        )
        if (holdout_fold := _find_calibration_fold(counts)) is None:
            return ToxicityModel(base_rate)
        lexicon = _fit_lexicon(sample_df, base_rate + (1 - base_rate) * _TIER_LIFTS)
        features_df = materialize(
            lexicon.with_features(sample_df).orderBy("doc_id").limit(max_labelled)
        ).repartition(_TRAINING_PARTITIONS)

    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=64,
        minInstancesPerNode=3,
        seed=seed,
    )
    trees = gbt.fit(features_df.where(col("fold") != holdout_fold))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    calibration = isotonic.fit(
        trees.transform(features_df.where(col("fold") == holdout_fold))
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _find_calibration_fold(fold_labels: Collection[tuple[int, int]]) -> int | None:
    """Return the first fold with both labels inside and outside it, or None if there is none.

    ``fold_labels`` holds the observed (fold, label) pairs.
    """
    splits = (
        {(fold == holdout, label) for fold, label in fold_labels}
        for holdout in range(_FOLDS)
    )
    return next(
        (holdout for holdout, pairs in enumerate(splits) if len(pairs) == 4), None
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int, seed: int
) -> DataFrame:
    """Sample labelled documents and deduplicate them by longest shingle and label.

    Returns ``doc_id``, ``text``, ``label`` and ``fold``.
    """
    sampled_labels_df = (
        labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(random_bits(seed, "toxicity sample", "doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled_df = select_texts(docs).join(broadcast(sampled_labels_df), "doc_id")

    def add_dedup_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens, offsets = Words.of(to_utf8(chunk["text"])).shingles(5)
            keys = [
                tokens[start:end].min(initial=2**64 - 1)
                for start, end in pairwise(offsets)
            ]
            yield chunk.append_column("family", pa.array(np.array(keys).view(np.int64)))

    keyed_df = labelled_df.mapInArrow(
        add_dedup_key, extend_schema(labelled_df, "family bigint")
    )
    fold = pmod(random_bits(seed, "toxicity fold", "family"), lit(_FOLDS)).cast("int")
    return (
        top_n_per_group(keyed_df, ["family", "label"], ["doc_id"], 1)
        .select("doc_id", "text", "label", fold.alias("fold"))
        .repartition(min(get_parallelism(docs.sparkSession), 1 + max_labelled // 4096))
    )


def _distinct_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    batch = TextBatch(texts)
    word_ids, offsets = distinct_per_segment(batch.numbers, batch.words.offsets)
    terms = batch.terms()
    return distinct_per_segment(terms[word_ids].ravel(), offsets * terms.shape[1])


def _fit_lexicon(sample_df: DataFrame, tier_thresholds: np.ndarray) -> Lexicon:
    """Assign term tiers from toxic and total document counts, leaving out each fold in turn."""
    group, n = col("group"), col("n")
    counts_df = count_keys(
        sample_df.withColumn("group", 2 * col("fold") + col("label")), _distinct_terms
    )
    out_of_fold = [
        when(shiftright(group, 1) != fold, n).otherwise(0) for fold in range(_FOLDS + 1)
    ]
    bounds = [
        _wilson_lower_bound(F.sum(count * (group % 2)), F.sum(count))
        for count in out_of_fold
    ]
    term_stats = (
        counts_df.groupBy("key")
        .agg(array(*bounds).alias("shares"))
        .where(array_max("shares") >= float(tier_thresholds[0]))
        .toArrow()
    )
    bounds = (
        term_stats["shares"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FOLDS + 1)
    )
    return Lexicon(
        term_stats["key"].to_numpy(),
        np.digitize(bounds, tier_thresholds).astype(np.int8),
    )


def _wilson_lower_bound(toxic: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for ``toxic / total``."""
    z_sq = _CONFIDENCE_Z**2
    variance = toxic * (total - toxic) / greatest(total, lit(1))
    return (toxic + z_sq / 2 - _CONFIDENCE_Z * sqrt(variance + z_sq / 4)) / (
        total + z_sq
    )
