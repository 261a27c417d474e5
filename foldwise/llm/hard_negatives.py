"""Hard negative mining for contrastive training, by exact search over all rows.

A useful negative scores nearly as high as a positive, but not so high that it is likely to be a
mislabelled positive. The first pass finds each anchor's positives, and the second finds the
top-scoring rows with other labels within a score window below each positive's score.

In both passes, each task buffers one bounded block of anchors and streams one stripe of the rows.
Tiles of the two are multiplied with Strassen's algorithm, and each task emits only its top-k heaps,
which are merged across stripes. Nothing is collected or broadcast, and stripes are partitioned by
id, so frequent labels or vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from foldwise.functions.numbers import integer_divide
from foldwise.functions.vectors import is_finite_vector
from foldwise.llm.score_heaps import HIGHEST_SCORE, LOWEST_SCORE, AnchorTile, Tile
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import materialize

_TILE_ROWS = 256
# Approximate per-task limits on buffered anchor vector components and on streamed rows.
_BLOCK_VALUES = 2**23
_STRIPE_ROWS = 2**19


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[Fraction, Fraction] = (Fraction(3, 10), Fraction(9, 10)),
    scale: int = 256,
    block_anchors: int = 2**14,
) -> DataFrame:
    """Mine training triplets from rows of ``vec_id``, ``embedding`` and an integer ``label``.

    Each component x is quantised to floor(scale * x), and a row's score is its inner product with
    the anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are
    the top ``n_positives`` other rows with the same label. Each positive is paired with the top
    ``n_negatives`` rows with other labels that score between the two ``window`` fractions of the
    positive's score, inclusive. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id`` and both scores.

    Rows with a null id, label or vector, or a null or non-finite component, are skipped. Shorter
    and empty vectors are zero-padded. Rows are deduplicated by id, keeping the greatest label and
    vector. Other columns are ignored, and empty input gives empty output. Scores that could
    overflow 64 bits raise an error. ``block_anchors`` controls task size and does not affect the
    result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] <= window[1] <= 1:
        raise ValueError(
            "needs a positive, a negative, and a window within the shares 0 to 1"
        )
    rows = materialize(_quantise_embeddings(embeddings, is_anchor, scale))
    grid = _SearchGrid.over(rows, block_anchors)
    anchors = rows.filter("is_anchor")

    full_range = struct(
        lit(LOWEST_SCORE).alias("low"), lit(HIGHEST_SCORE).alias("high")
    )
    positives = grid.best(
        anchors.withColumn("windows", array(full_range)), n_positives, True
    )
    negative_window = struct(
        (-_scale_score(-col("score"), window[0])).alias("low"),
        _scale_score(col("score"), window[1]).alias("high"),
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    windows = positives.groupBy("anchor_id").agg(
        collect_list(negative_window).alias("windows")
    )
    with_windows = anchors.join(
        windows.toDF("vec_id", "windows").hint("merge"), "vec_id"
    )
    return grid.best(with_windows, n_negatives, False).select(
        "anchor_id",
        "window.positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "window.positive_score",
        col("score").alias("negative_score"),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one row per valid ``vec_id``, with ``label``, integer ``vector`` and ``is_anchor``."""
    embedding = col("embedding")
    is_valid = is_finite_vector(embedding) | (size(embedding) == 0)
    row = struct(
        col("label").cast("bigint").alias("label"),
        embedding,
        is_anchor.alias("is_anchor"),
    )
    vector = transform("row.embedding", lambda x: floor(x.cast("double") * scale))
    return (
        embeddings.filter(
            is_valid & col("vec_id").isNotNull() & col("label").isNotNull()
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.label", vector.alias("vector"), "row.is_anchor")
    )


def _scale_score(score: Column, factor: Fraction) -> Column:
    """Compute floor(factor * score) exactly, for a score of any magnitude and sign."""
    product = score.cast("decimal(20, 0)") * factor.numerator
    return integer_divide(
        product - pmod(product, lit(factor.denominator)), factor.denominator
    )


@dataclass(frozen=True)
class _SearchGrid:
    """Partitions the search over ``rows`` into one task per anchor block and row stripe."""

    rows: DataFrame
    blocks: int
    stripes: int

    @classmethod
    def over(cls, rows: DataFrame, block_anchors: int) -> _SearchGrid:
        anchor_values = zeroifnull(F.sum(when(col("is_anchor"), size("vector"))))
        stats = rows.agg(count("*"), count_if("is_anchor"), anchor_values)
        n_rows, n_anchors, n_values = stats.first()
        n_blocks = math.ceil(
            max(n_anchors / block_anchors, n_values / _BLOCK_VALUES, 1)
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows,
            n_blocks,
            math.ceil(max(n_rows / _STRIPE_ROWS, parallelism / n_blocks)),
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per ``anchor_id`` and ``window``, with their score and rank."""

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            anchor_tiles = []
            for batch in batches:
                new_tiles = _iter_tiles(batch.filter(batch["windows"].is_valid()))
                anchor_tiles += [AnchorTile(tile, k, same_label) for tile in new_tiles]
                for candidates in map(
                    Tile, _iter_tiles(batch.filter(batch["windows"].is_null()))
                ):
                    for anchor_tile in anchor_tiles:
                        anchor_tile.meet(candidates)
            yield from (anchor_tile.best() for anchor_tile in anchor_tiles)

        window_type = anchors.schema["windows"].dataType.elementType.simpleString()
        schema = f"anchor_id bigint, window {window_type}, vec_id bigint, score bigint"
        partial_top_k = self._dealt(anchors).mapInArrow(search_partition, schema)
        order_by = [desc("score"), "vec_id"]
        return top_n_per_group(
            partial_top_k, ["anchor_id", "window"], order_by, k, "rank"
        )

    def _dealt(self, anchors: DataFrame) -> DataFrame:
        """Partition by task, anchors first, then sort by label so whole tiles can be skipped."""

        def hash_bucket(n_buckets: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(n_buckets))

        def all_buckets(n_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(n_buckets - 1)))

        buffered = anchors.withColumns(
            {"block": hash_bucket(self.blocks), "stripe": all_buckets(self.stripes)}
        )
        streamed = self.rows.withColumns(
            {"block": all_buckets(self.blocks), "stripe": hash_bucket(self.stripes)}
        )
        partition_id = (col("block") * self.stripes + col("stripe")).cast("int")
        return (
            buffered.unionByName(streamed, allowMissingColumns=True)
            .repartitionById(self.blocks * self.stripes, partition_id)
            .sortWithinPartitions(col("windows").isNull(), "label")
            .select("vec_id", "label", "vector", "windows")
        )


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _TILE_ROWS) for start in range(0, len(batch), _TILE_ROWS)
    )
