"""Fuzz tests for parsing and cropping, using seeded, deliberately malformed input."""

import csv
import math
import random

import numpy as np
from pyspark.sql.functions import col

from foldwise.functions.numbers import parse_decimal
from foldwise.sources.tables import from_records
from tests.brute_force import records


def corrupted_bytes(rng, content, positions):
    """Return ``content`` with the byte at one of ``positions`` replaced by a random byte."""
    position = rng.choice(positions)
    return content[:position] + bytes([rng.randrange(256)]) + content[position + 1 :]


def test_parse_decimal_matches_reference(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0199.eE+- dfx", k=rng.randint(0, 6))) for _ in range(5000)
    }
    df = from_records(spark, [(text,) for text in texts], "text string")
    valid_decimals = {
        t: float(t) for t in texts if records.is_decimal(t) and math.isfinite(float(t))
    }
    parsed = dict(df.select("text", parse_decimal(col("text"))).collect())
    assert parsed == dict.fromkeys(texts) | valid_decimals
