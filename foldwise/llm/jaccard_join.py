"""Exact Jaccard similarity self-join of word-shingle sets using signature trees.

1. Documents with identical shingle sets are deduplicated to one representative.
2. ``shingle_blocks`` assigns the sets to blocks so that similar sets share a block. A single tree
   over unrelated documents would prune nothing, because the OR of their bitmaps saturates.
3. Each block is a tree whose subtrees fit in a task. Spark processes the top level: subtree pairs
   in which all sets are guaranteed to match are resolved from their roots alone.
4. Tasks traverse the remaining subtree pairs, pruning node pairs by an upper bound on their
   overlap, and return link counts and a spanning forest instead of the matching pairs.
5. The forests are merged into connected components.

Counting links requires comparing every pair of subtrees in a block, but finding components does
not. When only components are needed, each subtree of a large block is first compared with a few
neighbours. Only the sets still outside their block's largest component are then compared with all
the rest, so a connected cluster of near-duplicates takes linear time.

Shingles are compared as 64-bit tokens, so results are exact up to hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_min,
    array_union,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.components import connected_components
from foldwise.llm.corpus import select_texts, filter_by_ids, exclude_by_ids
from foldwise.llm.shingle_blocks import (
    assign_blocks,
    build_shingle_sets,
    prefilter_candidates,
)
from foldwise.llm.signature_tree import is_similar
from foldwise.llm.subtrees import SUBTREE_SCHEMA, Subtree, join_subtrees, pack_subtree
from foldwise.operators.joins import attach
from foldwise.runtime import broadcast_if_small, materialize, get_parallelism

_TOKENS_PER_SUBTREE = 2**19
# Blocks with up to this many subtrees compare all pairs. Larger blocks first compare subtrees along
# the edges of a tree with this fan-out.
_NEIGHBOURS = 16


def find_similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: Fraction = Fraction(4, 5),
    subtree_sets: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets reach a Jaccard ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased; a text with fewer than ``width``
    words is a single shingle. Returns one row per ``doc_id`` with its set size (``n_shingles``),
    the smallest id in its connected component (``component_id``) and, if ``count_links`` is set,
    the number of documents it matches directly (``n_links``). ``subtree_sets`` controls task size
    and does not affect the result.

    Null texts, texts without words and null ids never match. Rows with the same id produce one row,
    based on their largest set. Long texts are not truncated, and empty input gives empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = select_texts(docs)
    largest_set = F.max(struct("size", "digest")).alias("set")
    doc_digests = (
        build_shingle_sets(texts, width, with_tokens=False)
        .groupBy("doc_id")
        .agg(largest_set)
    )
    doc_digests = materialize(doc_digests.select("doc_id", "set.*"))
    can_link = (col("size") > 0) & col("doc_id").isNotNull()
    distinct_sets = materialize(
        doc_digests.where(can_link)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    candidates = materialize(
        prefilter_candidates(texts, distinct_sets, width, threshold).drop("size")
    )
    shingle_sets = build_shingle_sets(
        filter_by_ids(texts, candidates), width, with_tokens=True
    )
    shingle_sets = materialize(
        shingle_sets.join(broadcast_if_small(candidates), ["doc_id", "digest"])
        .repartition("doc_id")
        .dropDuplicates(["doc_id"])
    )
    members = materialize(assign_blocks(shingle_sets, threshold))
    flagged_members = members.withColumn("is_open", lit(count_links))
    subtrees = materialize(_build_subtrees(shingle_sets, flagged_members, subtree_sets))
    links = materialize(_find_links(subtrees, threshold))
    roots = connected_components(links, "doc_id", "reached")
    pending_subtrees = subtrees.where(col("open_parts") < col("parts"))
    if (
        pending_subtrees.count()
        and (
            unresolved := materialize(
                _select_unresolved_blocks(members, pending_subtrees, roots)
            )
        ).count()
    ):
        extra_links = _find_links(
            materialize(_build_subtrees(shingle_sets, unresolved, subtree_sets)),
            threshold,
        )
        roots = connected_components(
            roots.union(extra_links.drop("links")), "node", "root"
        )

    roots = roots.withColumnRenamed("node", "doc_id")
    classes = (
        distinct_sets.join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(roots, "doc_id", "left")
        .where((col("copies") > 1) | coalesce("links", "root").isNotNull())
        .select(
            col("digest").alias("set"),
            "copies",
            coalesce("root", "doc_id").alias("component_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    # Give each document that cannot link a unique join key that matches no class.
    singleton_key = concat_ws(":", lit("alone"), "doc_id").cast("binary")
    keyed_docs = doc_digests.withColumn(
        "set", when(can_link, col("digest")).otherwise(singleton_key)
    )
    result = attach(keyed_docs, classes, "set", "copies", "doc_id").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _count_subtrees(condition: Column, subtree_sets: int) -> Column:
    """Return the number of subtrees needed for the block members that satisfy ``condition``."""
    n_tokens = F.sum(when(condition, col("size")))
    return ceil(
        greatest(count_if(condition) / subtree_sets, n_tokens / _TOKENS_PER_SUBTREE)
    )


def _select_unresolved_blocks(
    members: DataFrame, pending_subtrees: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of blocks whose ``pending_subtrees`` could still merge two components.

    ``is_open`` flags the members outside their block's largest component.
    """
    block_sizes = pending_subtrees.groupBy("block").agg(
        F.sum(size("members")).alias("n")
    )
    members_with_roots = materialize(
        attach(members, block_sizes, "block", "n", "doc_id", "inner")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("root", coalesce("root", "doc_id"))
    )
    component_sizes = members_with_roots.groupBy("block", "n", "root").count()
    largest_components = component_sizes.groupBy("block", "n").agg(
        F.max(struct("count", "root")).alias("main")
    )
    disconnected_blocks = largest_components.where(col("main.count") < col("n"))
    unresolved = attach(
        members_with_roots.drop("n"),
        disconnected_blocks,
        "block",
        "n",
        "doc_id",
        "inner",
    )
    is_open = (col("root") != col("main.root")).alias("is_open")
    return unresolved.select(*members.columns, is_open)


def _build_subtrees(
    shingle_sets: DataFrame, members: DataFrame, subtree_sets: int
) -> DataFrame:
    """Partition each block of two or more sets into ``parts`` subtrees, according to its size.

    The first ``open_parts`` subtrees hold the members flagged ``is_open``, which must be compared
    with all others. In a block with few parts, all are open, as that is cheaper than a second pass.
    """
    is_open = col("is_open")
    open_parts = col("open_parts")
    doc_hash = xxhash64("doc_id")
    min_open_parts = _count_subtrees(is_open, subtree_sets)
    n_parts = min_open_parts + _count_subtrees(~is_open, subtree_sets)
    blocks = members.groupBy("block").agg(
        count("*").alias("n"),
        n_parts.alias("parts"),
        when(n_parts <= _NEIGHBOURS, n_parts)
        .otherwise(min_open_parts)
        .alias("open_parts"),
    )
    part = when(
        is_open | (open_parts == col("parts")), pmod(doc_hash, open_parts)
    ).otherwise(open_parts + pmod(doc_hash, col("parts") - open_parts))
    assignments = attach(
        members, blocks.where(col("n") > 1), "block", "n", "doc_id", "inner"
    ).select("doc_id", "block", "earlier", "parts", "open_parts", part.alias("part"))
    schema = to_arrow_schema(StructType.fromDDL(SUBTREE_SCHEMA))

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns("sets").to_pylist()
            rows = [
                key | pack_subtree(sets.values)
                for key, sets in zip(keys, batch["sets"])
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        shingle_sets.join(broadcast_if_small(assignments), "doc_id")
        .repartition("block", "part")
        .groupBy("block", "part", "parts", "open_parts")
        .agg(
            collect_list(struct("doc_id", "copies", "size", "earlier", "tokens")).alias(
                "sets"
            )
        )
        .mapInArrow(pack_batches, SUBTREE_SCHEMA)
    )


def _find_links(subtrees: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges from ``doc_id`` to a connected id (``reached``) with partial ``links`` counts."""
    tasks = subtrees.select("block", "part", "root.centre", "members")
    multipart_subtrees = subtrees.where(col("parts") > 1)
    if multipart_subtrees.count() == 0:
        return _traverse_subtrees(
            tasks.withColumn("other_part", lit(None).cast("bigint")), threshold
        )

    pairs = materialize(_root_pairs(multipart_subtrees, threshold))
    left = multipart_subtrees.select("block", "part", "root.centre", "members")
    right = left.toDF("block", "other_part", "other_centre", "other_members")
    pair_tasks = (
        pairs.where(~col("all_link") & (col("part") < col("other_part")))
        .select("block", "part", "other_part")
        .join(left, ["block", "part"])
        .join(right, ["block", "other_part"])
    )
    guaranteed_links = (
        pairs.where("all_link")
        .groupBy("block", "part")
        .agg(collect_list("first_id").alias("others"), F.sum("copies").alias("links"))
        .join(
            multipart_subtrees.select(
                "block", "part", col("members.doc_id").alias("ids")
            ),
            ["block", "part"],
        )
        .withColumn("reached", array_min("others"))
    )
    return (
        _traverse_subtrees(
            tasks.unionByName(pair_tasks, allowMissingColumns=True), threshold
        )
        .union(guaranteed_links.select(explode("ids"), "reached", "links"))
        .union(guaranteed_links.select(explode("others"), "reached", lit(0)))
    )


def _traverse_subtrees(tasks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links within each row's subtree, or between its two subtrees if ``other_part`` is set."""

    def traverse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = []
            for row in range(len(batch)):
                left = _read_subtree(batch, row, "")
                is_pair = batch["other_part"][row].is_valid
                right = _read_subtree(batch, row, "other_") if is_pair else left
                results.append(join_subtrees(left, right, threshold))
            columns = [np.concatenate(column) for column in zip(*results)]
            yield pa.record_batch(columns, ["doc_id", "reached", "links"])

    partitioned_tasks = tasks.repartition(
        get_parallelism(tasks.sparkSession), "block", "part", "other_part"
    )
    return partitioned_tasks.mapInArrow(
        traverse_batches, "doc_id bigint, reached bigint, links bigint"
    )


def _read_subtree(batch: pa.RecordBatch, row: int, side: str) -> Subtree:
    centre, members = (batch[side + name][row].values for name in ("centre", "members"))
    return Subtree(centre.to_numpy(), members)


def _root_pairs(subtrees: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ordered subtree pairs to compare, except those pruned by size or by an earlier block.

    ``all_link`` flags pairs where even the lower bound on overlap meets the threshold. ``first_id``
    and ``copies`` refer to the ``other_part`` subtree.
    """
    part = col("part")
    n_exhaustive_parts = when(part < col("open_parts"), col("parts")).otherwise(
        col("open_parts")
    )
    children = sequence(part * _NEIGHBOURS + 1, (part + 1) * _NEIGHBOURS)
    neighbours = array_append(children, floor((part - 1) / _NEIGHBOURS))
    candidate_parts = array_union(sequence(lit(-1), n_exhaustive_parts - 1), neighbours)
    valid_parts = F.filter(candidate_parts, lambda x: x.between(0, col("parts") - 1))
    other_part = explode(valid_parts).alias("other_part")
    other_roots = subtrees.select(
        "block", col("part").alias("other_part"), col("root").alias("other")
    )
    pairs = subtrees.select("block", "part", "root", other_part).join(
        other_roots, ["block", "other_part"]
    )
    left, right = col("root"), col("other")
    centre_overlap = size(array_intersect(left.centre, right.centre))
    min_overlap = centre_overlap - left.lacking - right.lacking
    all_link = is_similar(min_overlap, left.max_size + right.max_size, threshold)
    max_overlap = least(left.max_size, right.max_size)
    may_link = is_similar(max_overlap, left.min_size + right.min_size, threshold)
    is_new_pair = (col("part") != col("other_part")) & ~arrays_overlap(
        left.claimed, right.claimed
    )
    return pairs.where(is_new_pair & may_link).select(
        "block",
        "part",
        "other_part",
        "other.first_id",
        "other.copies",
        (all_link & (left.is_first | right.is_first)).alias("all_link"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each similarity class and all columns."""
    classes = find_similarity_classes(docs, width, threshold, count_links=False)
    return exclude_by_ids(docs, classes.where(col("component_id") != col("doc_id")))
