"""Parallel parsing of a single CSV file of any size into typed rows with line numbers.

Spark's text source assigns each task the lines that start in its split. A record is always one
line, so an unclosed quote cannot affect other records. Parsing rules match
``foldwise.sources.csv``. Lines are parsed where they are read and never shuffled: line numbers are
derived from per-split line counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
)

from foldwise.operators.cleaning import REASON, accepted, get_rejected_rows
from foldwise.operators.joins import attach
from foldwise.operators.ordering import running_sum
from foldwise.runtime import materialize
from foldwise.sources.csv import fields_of, typed_lines, with_positions
from foldwise.sources.outputs import OutputFolder
from foldwise.sources.tables import escape_glob


def scan_large_csv(
    spark: SparkSession,
    location: str,
    schema: str,
    headers: Mapping[str, str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-empty line after the header (the first line) into a row typed by ``schema``.

    ``headers`` maps each column to its CSV header. ``line_no`` is 1-based and counts all lines.
    Rejected rows have a ``reason`` and their raw text in ``line``; both are null for valid rows.
    Invalid UTF-8 bytes are replaced with U+FFFD. The split size, controlled by
    ``spark.sql.files.maxPartitionBytes``, does not affect the result.
    """
    text_df = spark.read.text(escape_glob(location), lineSep="\n")
    if len(text_df.inputFiles()) > 1:
        raise ValueError(f"{location} is more than one file")
    value = make_valid_utf8("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    lines_df = text_df.select(
        line.alias("line"), col("_metadata.file_block_start").alias("_split")
    )
    header = lines_df.filter(col("_split") == 0).select(
        fields_of(col("line"))
    ).first() or [[]]

    fields_df = lines_df.withColumns(
        {
            "header": lit(header[0]).cast("array<string>"),
            "_place": monotonically_increasing_id(),
            "fields": fields_of(col("line")),
        }
    )
    mapped_df = with_positions(fields_df, schema, headers)
    parsed_df = typed_lines(mapped_df, schema, required, ["_split", "_place"])
    # Keep empty lines so they are counted. The generated IDs are stable only after checkpointing.
    keep_raw_line = col(REASON).isNotNull() | (col("line") == "")
    checkpoint_df = materialize(
        parsed_df.withColumn("line", when(keep_raw_line, col("line")))
    )

    splits_df = checkpoint_df.groupBy("_split").agg(
        count("*").alias("_n"), F.max("_place").alias("_last")
    )
    last_line_no = running_sum("_n", Window.partitionBy(lit(0)).orderBy("_split"))
    offsets_df = splits_df.select(
        "_split", "_n", (last_line_no - col("_last")).alias("_shift")
    )
    non_empty_df = checkpoint_df.filter(~col("line").eqNullSafe(""))
    line_no = (col("_place") + col("_shift")).alias("line_no")
    joined_df = attach(non_empty_df, offsets_df, "_split", "_n", "_place")
    return joined_df.select(
        line_no, *checkpoint_df.drop("_split", "_place").columns
    ).filter("line_no > 1")


def load_large_csv(
    location: str,
    schema: str,
    headers: Mapping[str, str],
    key: str,
    folder: OutputFolder,
    table: str,
) -> DataFrame:
    """Write a file's valid lines to ``table`` and its invalid lines to ``rejected_lines``.

    Returns an audit row for each line in either table: ``line_no``, an ``accepted`` flag and the
    parsed values (null if rejected). ``key`` is required, and duplicate keys are retained.
    """
    lines_df = scan_large_csv(folder.spark, location, schema, headers, [key])
    invalid_df = get_rejected_rows(lines_df).select("line_no", REASON, "line")
    outputs = folder.write_all(
        {table: accepted(lines_df).drop("line"), "rejected_lines": invalid_df}
    )
    value_cols = outputs[table].drop("line_no").columns
    accepted_df = outputs[table].select(
        "line_no", lit(True).alias("accepted"), *value_cols
    )
    rejected_df = outputs["rejected_lines"].select(
        "line_no", lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
