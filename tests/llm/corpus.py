"""Small synthetic corpora and sample data helpers for the tests."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, replace

from foldwise.sources.tables import from_records

SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo zi bé dü".split()


def sample_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table, scale="sf0.01"):
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def run_sample_sql(query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{sample_dir()}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts, *extra_columns, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples or texts numbered from 0.

    ``extra_columns`` are filled with a dummy value to test for column name collisions.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    df = from_records(spark, rows, "doc_id bigint, text string")
    return df.selectExpr(
        "*", *(f"'junk' AS `{name}`" for name in extra_columns)
    ).coalesce(partitions)


def with_invalid_utf8(docs):
    """Corrupt the text column by replacing each '¤' with 0xFF, which is never valid in UTF-8."""
    return docs.withColumn(
        "text", replace("text", lit("¤"), lit(b"\xff").cast("string"))
    )


def collect_tuples(df, *columns):
    """Collect the given columns as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
