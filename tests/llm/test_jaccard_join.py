"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from foldwise.llm import jaccard_join
from foldwise.llm.components import connected_components
from foldwise.llm.corpus import select_texts
from foldwise.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from foldwise.llm.shingle_blocks import assign_blocks, build_shingle_sets
from foldwise.llm.signature_tree import SETS_PER_LEAF, SignatureTree
from foldwise.sources.tables import from_records
from tests.llm.corpus import documents, generate_text, collect_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def smallest_reachable(neighbors):
    roots = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return roots


def brute_force_jaccard_join(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (text.encode().lower().split() for text in texts)
    ]
    neighbors = {
        n: [
            m
            for m, b in enumerate(shingle_sets)
            if n != m and a and len(a & b) >= threshold * len(a | b)
        ]
        for n, a in enumerate(shingle_sets)
    }
    roots = smallest_reachable(neighbors)
    return [
        (n, len(shingles), roots[n], len(neighbors[n]))
        for n, shingles in enumerate(shingle_sets)
    ]


def make_overlapping_corpus():
    """Generate edit chains, tight and loose clusters, shared passages and very short texts."""
    rng = random.Random(5)

    def apply_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["x", "y", generate_text(rng.random(), 1)]
            )
        return " ".join(words)

    texts = [generate_text("chain", 120)]
    for _ in range(40):
        texts.append(apply_edits(texts[-1], 1))
    texts += [apply_edits(generate_text("tight", 400), 1) for _ in range(90)]
    texts += [
        apply_edits(generate_text("loose", 110), rng.randint(0, 3)) for _ in range(130)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 15)}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("abC", k=rng.randint(0, 9))) for _ in range(100)]
    texts += [generate_text("growing", n) for n in range(1, 40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "subtree_sets"),
    [(3, Fraction(9, 10), 12), (5, Fraction(4, 5), 1024)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, subtree_sets
):
    texts = make_overlapping_corpus()
    result_df = find_similarity_classes(
        documents(spark, texts), width, threshold, subtree_sets
    )
    assert collect_tuples(result_df, *COLUMNS) == brute_force_jaccard_join(
        texts, width, threshold
    )


def test_components_are_exact_when_most_subtree_pairs_are_skipped(spark):
    texts = make_overlapping_corpus()
    threshold = Fraction(9, 10)
    result_df = find_similarity_classes(
        documents(spark, texts), 3, threshold, 4, count_links=False
    )
    assert collect_tuples(result_df, "*") == [
        row[:3] for row in brute_force_jaccard_join(texts, 3, threshold)
    ]


def test_single_component_needs_one_comparison_per_subtree(spark, monkeypatch):
    original_root_pairs = jaccard_join._root_pairs
    counts = []

    def spy_root_pairs(subtrees, threshold):
        pairs_df = original_root_pairs(subtrees, threshold)
        counts.append((subtrees.count(), pairs_df.filter("part < other_part").count()))
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_root_pairs", spy_root_pairs)
    texts = [f"{generate_text('shared', 60)} own{i}" for i in range(400)]
    result_df = find_similarity_classes(
        documents(spark, texts), subtree_sets=10, count_links=False
    )
    assert collect_tuples(result_df.select("component_id").distinct(), "*") == [
        (0,)
    ] and counts == [(40, 39)]


def test_result_is_unchanged_without_broadcast(spark, nothing_is_small):
    texts = make_overlapping_corpus()[:200]
    result_df = find_similarity_classes(documents(spark, texts), 2, Fraction(2, 3), 16)
    assert collect_tuples(result_df, *COLUMNS) == brute_force_jaccard_join(
        texts, 2, Fraction(2, 3)
    )


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (-5, "a b c d"),
        (1, "A  b c d e"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "é"),
        (6, "É"),
        (7, "p q"),
        (7, "p q"),
        (7, "p"),
        (8, long_text),
        (2**62, long_text + " more"),
        (None, "a b c d"),
    ]
    docs = documents(spark, rows, "size", "digest", "tokens", "component_id")
    assert collect_tuples(find_similarity_classes(docs, 1), *COLUMNS) == [
        (-5, 4, -5, 1),
        (1, 5, -5, 1),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (5, 1, 5, 0),
        (6, 1, 6, 0),
        (7, 2, 7, 0),
        (8, 100_000, 8, 1),
        (2**62, 100_001, 8, 1),
        (None, 4, None, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.count() == 0 and deduplicated_df.columns == docs.columns


def test_passage_shared_by_all_documents_does_not_merge_blocks(spark):
    texts = [
        f"{generate_text('passage', 70)} {generate_text(i // 2, 30)}"
        for i in range(100)
    ]
    shingle_sets_df = build_shingle_sets(
        select_texts(documents(spark, texts)), 5, with_tokens=True
    )
    block_sizes_df = (
        assign_blocks(shingle_sets_df, Fraction(4, 5)).groupBy("block").count()
    )
    assert collect_tuples(block_sizes_df, "block", "count") == [
        (block, 2) for block in range(0, 100, 2)
    ]


def test_traversal_prunes_unrelated_subtrees():
    group_ids = np.repeat(np.arange(8), SETS_PER_LEAF)
    bitmaps = np.eye(8, dtype=np.uint64)[group_ids] * np.uint64(2**40 - 1)
    tree = SignatureTree(bitmaps, np.full(len(group_ids), 42), Fraction(9, 10))
    assert len(tree.leaf_pairs(tree)) == 8
    assert np.array_equal(tree.links(tree), group_ids[:, None] == group_ids)


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((rng.randint(60, 260), rng.randint(60, 260)) for _ in range(120)),
    ]
    neighbors = {node: [] for edge in edges for node in edge}
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    result_df = connected_components(
        from_records(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        pair for pair in smallest_reachable(neighbors).items() if pair[0] != pair[1]
    ]
    assert collect_tuples(result_df, "node", "root") == sorted(expected)


def test_plan_size_estimates_do_not_compound_across_iterations(spark, nothing_is_small):
    edges_df = from_records(
        spark, [(node, node + 1) for node in range(8)], "a bigint, b bigint"
    )
    result_df = connected_components(edges_df, "a", "b")
    assert result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert collect_tuples(result_df, "node", "root") == [
        (node, 0) for node in range(1, 9)
    ]
