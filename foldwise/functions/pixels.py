"""Pixel operations on batches of square greyscale images, with per-image parameters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, octet_length, replace

from foldwise.functions.arrow import from_images, from_matrix, to_images

BLACK, WHITE = 0, 255

# Images per NumPy call, small enough for the coordinate arrays to fit in the CPU cache.
_IMAGE_BATCH_SIZE = 64


def count_non_white_pixels(pixels: Column) -> Column:
    """Count the non-white pixels. Long white runs are removed first for speed."""
    remaining = pixels.cast("string")
    for run_length in (32, 1):
        remaining = replace(remaining, lit(bytes([WHITE]) * run_length).cast("string"))
    return octet_length(remaining)


def intensities(pixels: Column, size: int) -> Column:
    """Normalise the bytes of a ``size`` x ``size`` image to floats from 0 (black) to 1 (white)."""

    @arrow_udf("array<float>")
    def to_intensities(images: pa.Array) -> pa.Array:
        return from_matrix(to_images(images, 1, size * size)[:, 0] / np.float32(WHITE))

    return to_intensities(pixels)


def map_images(
    kernel: Callable[..., np.ndarray],
    size: int,
    pixels: Column | str,
    *parameters: Column | str,
) -> Column:
    """Apply one of this module's kernels to a binary column, one Arrow batch at a time."""

    @arrow_udf("binary")
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        images = to_images(columns[0], size, size)
        kernel_args = [column.to_numpy()[:, None, None] for column in columns[1:]]
        result = np.empty_like(images)
        for start in range(0, len(images), _IMAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _IMAGE_BATCH_SIZE)
            result[batch_slice] = kernel(
                images[batch_slice], *(a[batch_slice] for a in kernel_args)
            )
        return from_images(result)

    return apply_kernel(pixels, *parameters)


def _centred_grid(images: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    centre = images.shape[1] / 2
    x = np.arange(images.shape[1]) - (centre - 0.5)
    return x[None, :], x[:, None], centre


def _resample(
    images: np.ndarray, rows: np.ndarray, columns: np.ndarray, fill: int
) -> np.ndarray:
    """Sample each pixel from the given source coordinates, using ``fill`` when out of bounds."""
    num_images, size, _ = images.shape
    padded = np.pad(images, ((0, 0), (1, 1), (1, 1)), constant_values=fill)
    rows, columns = (
        np.floor(pos).clip(-1, size).astype(np.int32) + 1 for pos in (rows, columns)
    )
    row_offsets = np.arange(num_images, dtype=np.int32)[:, None, None] * (size + 2)
    return padded.take((row_offsets + rows) * (size + 2) + columns)


def rotate(images: np.ndarray, degrees: np.ndarray, fill: int = BLACK) -> np.ndarray:
    """Rotate anticlockwise about the centre using nearest-neighbour sampling."""
    x, y, centre = _centred_grid(images)
    cos = np.cos(np.radians(degrees))
    sin = np.sin(np.radians(degrees))
    return _resample(
        images, centre + x * sin + y * cos, centre + x * cos - y * sin, fill
    )


def translate(
    images: np.ndarray, dx: np.ndarray, dy: np.ndarray, fill: int = BLACK
) -> np.ndarray:
    """Shift ``dx`` pixels right and ``dy`` pixels down."""
    x, y, centre = _centred_grid(images)
    return _resample(images, centre + y - dy, centre + x - dx, fill)


def zoom(images: np.ndarray, factor: np.ndarray, fill: int = BLACK) -> np.ndarray:
    """Scale about the centre using nearest-neighbour sampling."""
    x, y, centre = _centred_grid(images)
    return _resample(images, centre + y / factor, centre + x / factor, fill)


def jitter(
    images: np.ndarray, brightness: np.ndarray, contrast: np.ndarray
) -> np.ndarray:
    """Adjust brightness, then adjust contrast around each image's mean intensity."""
    brightened = np.floor(brightness * images).clip(BLACK, WHITE)
    mean = np.floor(brightened.mean(axis=(1, 2), keepdims=True) + 0.5)
    return (
        np.floor(mean + contrast * (brightened - mean))
        .clip(BLACK, WHITE)
        .astype(np.uint8)
    )
