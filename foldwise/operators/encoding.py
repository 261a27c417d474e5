"""Feature encoding: standardisation, one-hot encoding, interaction terms and label encoding."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    posexplode_outer,
    reverse,
    size,
    stddev_pop,
    struct,
    when,
)

from foldwise.runtime import collect_bounded

FEATURES = "features"

# Models hold one coefficient per level, so fail fast if an ID column is passed as categorical.
MAX_LEVELS = 4096


@dataclass(frozen=True)
class ScaledFeature:
    """A numeric column standardised to a z-score. Null inputs become NaN."""

    name: str
    column: str
    mean: float
    deviation: float

    def value(self) -> Column:
        return coalesce((col(self.column) - self.mean) / self.deviation, lit(math.nan))


@dataclass(frozen=True)
class IndicatorFeature:
    """A one-hot feature that is 1 where ``column`` equals ``level`` and 0 otherwise."""

    name: str
    column: str
    level: str

    def value(self) -> Column:
        return col(self.column).cast("string").eqNullSafe(self.level).cast("double")


@dataclass(frozen=True)
class Encoding:
    """Fitted means, standard deviations, levels and feature order, reusable on other DataFrames."""

    scales: tuple[ScaledFeature, ...]
    indicators: tuple[IndicatorFeature, ...]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.scales + self.indicators]

    def transform(self, df: DataFrame, flags: str | None = None) -> DataFrame:
        """Add the ``features`` vector. Null or unseen levels are encoded as all zeros.

        For records with precomputed indicators, ``flags`` names an array column of (name, value)
        entries. The last entry for a feature takes precedence, and missing features default to 0.
        """
        scaled = [scale.value() for scale in self.scales]
        if flags is None:
            return df.withColumn(
                FEATURES, array(*scaled, *(i.value() for i in self.indicators))
            )

        def lookup_flag(name: Column) -> Column:
            reverse_position = array_position(reverse(col(flags)["name"]), name).cast(
                "int"
            )
            value = get(flags, size(flags) - reverse_position)["value"]
            return coalesce(value.cast("double"), lit(0.0))

        flag_values = F.transform(
            lit(self.names[len(scaled) :]).cast("array<string>"), lookup_flag
        )
        return df.withColumn(FEATURES, concat(array(*scaled), flag_values))

    def to_document(self) -> dict:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping) -> Encoding:
        return cls(
            tuple(ScaledFeature(**scale) for scale in document["scales"]),
            tuple(
                IndicatorFeature(**indicator) for indicator in document["indicators"]
            ),
        )


def fit_encoding(
    df: DataFrame,
    numeric_cols: Sequence[str] = (),
    categorical_cols: Sequence[str] = (),
    prefixes: tuple[str, str] = ("", ""),
) -> Encoding:
    """Fit an encoding in a single pass over ``df``.

    Numeric columns are centred and scaled by their population standard deviation (1 if constant).
    Categorical columns are one-hot encoded as '<column>_<level>', dropping the first level in
    code-point order. ``prefixes`` holds the name prefixes for numeric and categorical features.
    """

    def to_struct(name: str, level: Column, value: Column) -> Column:
        return struct(
            lit(name).alias("column"),
            level.cast("string").alias("level"),
            value.cast("double").alias("value"),
        )

    structs = [to_struct(name, lit(None), col(name)) for name in numeric_cols]
    structs += [to_struct(name, col(name), lit(None)) for name in categorical_cols]
    has_variance = F.min("value") < F.max("value")
    stats_df = (
        df.select(inline(array(*structs)))
        .groupBy("column", "level")
        .agg(
            avg("value").alias("mean"),
            when(has_variance, stddev_pop("value")).alias("deviation"),
        )
    )
    rows = collect_bounded(stats_df, MAX_LEVELS, "levels to encode")
    moments = {
        row.column: (row.mean or 0.0, row.deviation or 1.0)
        for row in rows
        if not row.level
    }

    def get_levels(name: str) -> list[str]:
        return sorted(
            row.level for row in rows if row.column == name and row.level is not None
        )

    return Encoding(
        tuple(
            ScaledFeature(prefixes[0] + name, name, *moments.get(name, (0.0, 1.0)))
            for name in numeric_cols
        ),
        tuple(
            IndicatorFeature(f"{prefixes[1]}{name}_{level}", name, level)
            for name in categorical_cols
            for level in get_levels(name)[1:]
        ),
    )


def interaction_names(names: Sequence[str]) -> list[str]:
    """Return the feature names for the output of ``with_interactions``: 'a', 'b', then 'a b'."""
    return [*names, *(f"{a} {b}" for a, b in combinations(names, 2))]


def with_interactions(df: DataFrame, num_features: int) -> DataFrame:
    """Append all pairwise interaction terms to ``features``, excluding squared terms."""
    factors = [f"_factor{i}" for i in range(num_features)]
    terms = [*factors, *(f"{a} * {b}" for a, b in combinations(factors, 2))]
    # Extracting factors into columns keeps the generated code small enough for the JVM to compile.
    return (
        df.selectExpr(
            "*", *(f"{FEATURES}[{i}] AS {name}" for i, name in enumerate(factors))
        )
        .withColumn(FEATURES, expr(f"array({', '.join(terms)})"))
        .drop(*factors)
    )


def explode_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode ``features`` to one row per element, with ``position``, ``feature`` and ``value``."""
    other_cols = [name for name in df.columns if name != FEATURES]
    exploded_df = df.select(
        *other_cols, posexplode_outer(FEATURES).alias("position", "value")
    )
    return exploded_df.withColumn("feature", lit(list(names))[col("position")])


def count_by_class(df: DataFrame, column: str) -> dict:
    """Return the row count for each non-null class, in ascending class order."""
    counts_df = df.filter(col(column).isNotNull()).groupBy(column).count()
    return dict(sorted(collect_bounded(counts_df, MAX_LEVELS, "classes")))


def encode_label(value: Column, classes: Sequence) -> Column:
    """Return the zero-based index of ``value`` in ``classes``, or null if it is not found."""
    cases = [when(value == name, i) for i, name in enumerate(classes)]
    return coalesce(*cases, lit(None).cast("int"))


def decode_label(label: Column, classes: Sequence) -> Column:
    """Return the class at the zero-based index ``label``."""
    return get(lit(list(classes)), label)


def with_balanced_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``weight`` column with an equal total per class and a mean of 1 over all rows."""
    counts = count_by_class(df, label_col)
    class_weights = [
        sum(counts.values()) / (len(counts) * count) for count in counts.values()
    ]
    weight = decode_label(encode_label(col(label_col), list(counts)), class_weights)
    return df.withColumn("weight", weight.cast("double"))
