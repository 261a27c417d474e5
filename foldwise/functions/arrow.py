"""Vectorised conversions between Arrow columns and NumPy arrays, for use on executors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with ``fields_ddl`` appended, for use with ``mapInArrow``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields_ddl).fields])


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an array column with exactly ``width`` elements per row to a (rows, width) matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_padded_matrix(vectors: pa.Array, width: int, fill_value: float) -> np.ndarray:
    """Convert an array column with at most ``width`` elements per row to a right-padded matrix."""
    matrix = np.full((len(vectors), width), fill_value)
    is_present = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_present] = vectors.flatten().to_numpy()
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an array column."""
    num_rows, width = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_images(pixels: pa.Array, height: int, width: int) -> np.ndarray:
    """Convert a binary column of same-size greyscale images to a (rows, height, width) array."""
    size = height * width
    packed = pixels.cast(pa.binary(size))
    flat = np.frombuffer(
        packed.buffers()[1], np.uint8, len(packed) * size, packed.offset * size
    )
    return flat.reshape(len(packed), height, width)


def from_images(images: np.ndarray) -> pa.Array:
    """Convert a batch of greyscale images to a binary column in row-major order."""
    buffer = pa.py_buffer(np.ascontiguousarray(images, np.uint8).ravel())
    fixed_size_type = pa.binary(math.prod(images.shape[1:]))
    return pa.Array.from_buffers(fixed_size_type, len(images), [None, buffer]).cast(
        pa.binary()
    )
