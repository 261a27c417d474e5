"""Exact deduplication by skew-safe salted aggregation, using only DataFrame operations.

A text whose digest occurs once is unique, so only the remaining texts are compared. They are
aggregated in three stages, each keyed by the full content: per input partition, per salt of a
digest, and across salts. A text with a billion duplicates therefore sends one row per partition
into the first shuffle and one per salt into the second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from foldwise.llm.corpus import (
    text_or_empty,
    select_texts,
    filter_by_ids,
    exclude_by_ids,
)
from foldwise.operators.joins import attach
from foldwise.runtime import materialize

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def find_copies(
    docs: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal after whitespace normalisation.

    Returns one row per input row: ``doc_id``, the group's smallest id as ``keep_id``,
    ``group_size``, ``kept`` and the ``digest`` of the normalised text. Different texts stay in
    separate groups even if their digests collide.

    Null and empty texts form one group. Duplicate rows each count towards ``group_size`` and get
    the same result. A null id is kept only if its group has no other ids. Long texts are compared
    in full, and empty input gives empty output.
    """
    content = normalised_text().alias("content")
    hashed = (
        select_texts(docs)
        .select("doc_id", content)
        .withColumn("digest", digest(col("content")))
    )
    digests = materialize(hashed.drop("content"))
    duplicate_digests = digests.groupBy("digest").count().filter(col("count") > 1)
    candidates = filter_by_ids(
        hashed, attach(digests, duplicate_digests, "digest", "count", "doc_id", "inner")
    )

    groups = materialize(_aggregate_duplicates(candidates, salts))
    per_digest = groups.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        count("content").alias("colliding"),
    )
    members = attach(digests, per_digest, "digest", "group_size", "doc_id")
    members = members.filter(coalesce("colliding", lit(0)) == 0).drop("colliding")
    collisions = groups.filter(col("content").isNotNull())
    if not collisions.isEmpty():
        collision_members = candidates.join(collisions, ["digest", "content"])
        members = members.unionByName(collision_members.drop("content"))

    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def _aggregate_duplicates(candidates: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text, with ``content`` null unless its digest collides.

    The salt is constant within a partition, so the map side of the first aggregation emits one
    row per text and partition.
    """
    salted = candidates.withColumn("salt", spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = partial_groups.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", when(has_collision, col("content")))


def drop_copies(docs: DataFrame, salts: int = 256) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the smallest id and all its columns.

    Fully duplicated rows are reduced to one. If different texts share an id, dropping one drops
    them all, but rows with a null id are evaluated individually.
    """
    duplicates = materialize(
        find_copies(docs, salts).filter(col("group_size") > 1).drop("digest")
    )
    candidates = filter_by_ids(
        docs, duplicates.filter("kept OR doc_id IS NULL")
    ).select(
        normalised_text().alias("content"), col("doc_id"), struct("*").alias("row")
    )
    window = Window.partitionBy("content").orderBy(
        asc_nulls_last("doc_id"), to_json("row")
    )
    deduped = candidates.withColumn("place", row_number().over(window)).filter(
        col("place") == 1
    )
    return exclude_by_ids(docs, duplicates).union(deduped.select("row.*"))
