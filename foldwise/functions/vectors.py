"""Expressions over array columns of features, logits and probabilities."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_remove,
    coalesce,
    exp,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
)

# Spark interprets higher-order functions, which is several times slower than generated code.
# This many leading elements of a vector are unrolled, and only the rest go through a lambda.
_UNROLL_SIZE = 16


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal of numbers, strings or structs, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func``, evaluating it once per row instead of once per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def vector_sum(vector: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every element and return the sum as a double."""
    zero = lit(0.0)
    head = (coalesce(func(get(vector, i)), zero) for i in range(_UNROLL_SIZE))
    tail = F.slice(vector, _UNROLL_SIZE + 1, F.size(vector))
    return sum(head, aggregate(tail, zero, lambda acc, x: acc + func(x)))


def vector_map(vector: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to every element."""
    size = F.size(vector)
    head = array(*(func(get(vector, i)) for i in range(_UNROLL_SIZE)))
    return when(size <= _UNROLL_SIZE, F.slice(head, 1, size)).otherwise(
        transform(vector, func)
    )


def dot(vector_col: str, weights: Sequence[float]) -> Column:
    """Return the dot product of the column named ``vector_col`` and constant weights."""

    def build_sum(terms: Sequence[str]) -> str:
        mid = len(terms) // 2
        return (
            f"({build_sum(terms[:mid])} + {build_sum(terms[mid:])})"
            if mid
            else terms[0]
        )

    products = [
        f"{vector_col}[{i}] * {float(w)!r}D" for i, w in enumerate(weights) if w != 0
    ]
    return expr(build_sum(products or ["0D"]))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def is_finite_vector(vector: Column) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite element, else false or null.

    NaN sorts above infinity, and ``array_contains`` returns null if there is no match and an
    element is null, so two codegen built-ins cover all cases without a lambda.
    """
    negative_infinity = lit(-math.inf).cast("float")
    return (array_max(vector) < math.inf) & ~array_contains(vector, negative_infinity)


def is_valid_index(index: Column, vector: Column) -> Column:
    """Return true if the zero-based ``index`` is within the bounds of ``vector``."""
    return (index >= 0) & (index < F.size(vector))


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the first maximum element."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def rank_at_index(index: Column, scores: Column) -> Column:
    """Return the zero-based descending rank of ``scores[index]``; ties go to the lower index."""
    target_score = get(scores, index)
    num_higher = F.size(F.filter(scores, lambda score: score > target_score))
    num_tied_before = index - F.size(
        array_remove(F.slice(scores, 1, index), target_score)
    )
    return when(argmax(scores) == index, 0).otherwise(num_higher + num_tied_before)
