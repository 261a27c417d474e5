"""Test hard-negative mining against a brute-force all-pairs reference."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from foldwise.llm.hard_negatives import mine_hard_negatives
from foldwise.llm.score_heaps import TopKHeaps
from foldwise.llm.strassen import inner_products
from foldwise.sources.tables import from_records
from tests.llm.corpus import collect_tuples
from tests.support import get_physical_plan

SIDES = st.integers(0, 13)


def run_mining(spark, rows, **options):
    embeddings_df = from_records(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    input_df = embeddings_df.selectExpr(
        "*", "1 AS vector", "1 AS row", "1 AS windows", "1 AS score"
    )
    return mine_hard_negatives(input_df, col("vec_id") % 5 == 0, **options)


def expected_triples(rows):
    valid = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label, *(vector or ())) and all(
            map(math.isfinite, vector)
        ):
            valid[vec_id] = max(valid.get(vec_id, (label, vector)), (label, vector))
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, (_, vector) in valid.items()
    }
    triples = []
    for anchor in (vec_id for vec_id in valid if vec_id % 5 == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantized[anchor], vec))
            for n, vec in quantized.items()
        }
        ranking = sorted(set(valid) - {anchor}, key=lambda n: (-scores[n], n))
        positives = [n for n in ranking if valid[n][0] == valid[anchor][0]]
        negatives = [n for n in ranking if valid[n][0] != valid[anchor][0]]
        for p in positives[:5]:
            hard_negatives = [
                n
                for n in negatives
                if 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]
            ]
            triples += [
                (anchor, p, rank, n, scores[p], scores[n])
                for rank, n in enumerate(hard_negatives[:10], 1)
            ]
    return sorted(triples)


def make_edge_case_rows():
    """Build low-precision vectors with many ties (a third are identical), plus edge-case rows."""
    rng = random.Random(0)
    vectors = [[rng.randint(-2, 3) / 256 for _ in range(41)] for _ in range(900)]
    rows = [
        (n - 50, vectors[n * (n % 3 > 0)], rng.choice([0, 0, 1, 2])) for n in range(900)
    ]
    rows += [
        (1000, None, 1),
        (1005, [1.0], None),
        (None, [9.0], 1),
        (1010, [1.0, None], 1),
    ]
    rows += [
        (1015 + n, [9.0, x], 1) for n, x in enumerate([math.nan, math.inf, -math.inf])
    ]
    rows += [
        (1020, [], 1),
        (1025, [0.02], 2),
        (1030, [0.004] * 3000, 0),
        (1035, [-0.001] * 41, 7),
    ]
    return rows + [
        (1040, [1.0], 8),
        (1041, [-1.0], 8),
        rows[55],
        rows[55],
        (6, [0.01], 9),
    ]


@settings(deadline=None)
@given(SIDES, SIDES, SIDES, st.sampled_from([9, 2**62]))
def test_strassen_matches_matmul_even_with_overflow(n_rows, inner_dim, n_cols, bound):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-bound, bound, (count, inner_dim)) for count in (n_rows, n_cols)
    )
    assert np.array_equal(inner_products(left, right, leaf_side=2), left @ right.T)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-3, 3)), max_size=40),
    st.randoms(),
)
def test_merged_heaps_keep_global_top_k(candidates, rng):
    ids = rng.sample(range(-20, 20), len(candidates))
    entries = np.array(
        [(*candidate, vec_id) for candidate, vec_id in zip(candidates, ids)], int
    ).reshape(-1, 3)
    merged = TopKHeaps(3, 4)
    for partition in np.array_split(entries, 3):
        heaps = TopKHeaps(3, 4)
        for batch in np.array_split(partition, 2):
            heaps.offer(*batch.T)
        merged.offer(*heaps.entries())
    ranking = sorted(entries.tolist(), key=lambda entry: (-entry[1], entry[2]))
    expected = [
        entry for heap in range(3) for entry in [e for e in ranking if e[0] == heap][:4]
    ]
    assert sorted(merged.entries().T.tolist()) == sorted(expected)


def test_triples_match_reference_on_edge_case_rows(spark):
    result_df = run_mining(spark, make_edge_case_rows())
    assert sorted(map(tuple, result_df.collect())) == expected_triples(
        make_edge_case_rows()
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Broadcast", "CartesianProduct")
    )


def test_triples_are_independent_of_block_size(spark, like_a_cluster):
    result_df = run_mining(spark, make_edge_case_rows(), block_anchors=70)
    assert collect_tuples(result_df, "*") == expected_triples(make_edge_case_rows())


def test_score_bounds_are_inclusive_near_int64_limit(spark):
    magnitude, scores = 2.0**48, [100, 91, 90, 30, 29]
    rows = [
        (0, [magnitude], 0),
        *((n + 11 + n // 4, [s / 256], n) for n, s in enumerate(scores)),
    ]
    with pytest.raises(Exception, match="too long for 64-bit scores"):
        run_mining(spark, rows + [(1, [magnitude], 0)]).collect()
    rows = [
        (vec_id, [x * 2**24 if vec_id else x / 2**25], label)
        for vec_id, (x,), label in rows
    ]
    actual = collect_tuples(run_mining(spark, rows), "*")
    assert actual == expected_triples(rows) and [row[-1] >> 55 for row in actual] == [
        90,
        30,
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_returns_no_triples_without_rows_anchors_or_negatives(spark, rows):
    assert run_mining(spark, rows).count() == 0
