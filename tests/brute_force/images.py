"""Reference implementations of archive extraction and image decoding, cropping and augmentation."""

import io
import math
import re
import struct
import zipfile
import zlib

import numpy as np

from tests.brute_force.records import md5


def extract_archives(archives):
    """Return the most recently uploaded file for each path, and the ids of unreadable archives."""
    files, corrupt_ids = {}, []
    for upload in sorted(
        archives, key=lambda row: (row["uploaded_at"], row["archive_id"])
    ):
        try:
            with zipfile.ZipFile(io.BytesIO(upload["content"])) as archive:
                entries = [entry for entry in archive.infolist() if not entry.is_dir()]
                members = {entry.filename: archive.read(entry) for entry in entries}
        except (
            zipfile.BadZipFile,
            zlib.error,
            EOFError,
            OSError,
            RuntimeError,
            ValueError,
        ):
            corrupt_ids.append(upload["archive_id"])
        else:
            files |= {
                path: upload | {"path": path, "content": c}
                for path, c in members.items()
            }
    return list(files.values()), corrupt_ids


def decode(content):
    """Decode a complete, uncompressed 8-bit BMP to a greyscale array; otherwise return None."""
    if not content or len(content) < 54 or content[:2] != b"BM":
        return None
    offset, _, width, height, _, bits, compression = struct.unpack_from(
        "<IIiiHHI", content, 10
    )
    stride = math.ceil(width / 4) * 4
    if (bits, compression) != (8, 0) or width <= 0 or height == 0:
        return None
    if len(content) < offset + stride * abs(height):
        return None
    rows = [
        np.frombuffer(content, np.uint8, width, offset + stride * n)
        for n in range(abs(height))
    ]
    return np.array(rows[::-1] if height > 0 else rows)


def decode_listed_images(files):
    """Map each pangram BMP path to its image (None if undecodable), in seeded sampling order."""
    bmp_files = [
        file for file in files if re.fullmatch(r"pangrams/[^/]*\.bmp", file["path"])
    ]
    bmp_files.sort(key=lambda file: md5(f"42:sample:{file['path']}"))
    return {file["path"]: decode(file["content"]) for file in bmp_files}


def is_sheet(image):
    return image is not None and image.shape == (400, 400)


def ink(pixels):
    return len(pixels) - pixels.count(255)


def _find_margin(lines, edge):
    return next(
        (n for n, line in enumerate(lines) if line[edge] == 255 and line.min() < 255), 0
    )


def extract_bands(image, tight=False):
    """Yield each band's (left, top, bottom) margins and its trimmed pixels."""
    for band in np.split(image, 2) if is_sheet(image) else []:
        left = _find_margin(band.T, 0)
        top = _find_margin(band, 0)
        bottom = _find_margin(band[::-1], -1)
        trimmed = band[top : 200 - bottom, left : 400 - bottom]
        if tight and band.min() < 255:
            rows, columns = np.nonzero(band < 255)
            trimmed = band[
                rows.min() : rows.max() + 1, columns.min() : columns.max() + 1
            ]
        yield (left, top, bottom), trimmed


def windows(image, tight=False, stride=12):
    results = []
    for band, (_, trimmed) in enumerate(extract_bands(image, tight)):
        padding = b"\xff" * ((32 - trimmed.shape[1]) // 2)
        for x in range(0, trimmed.shape[1] - 31, stride) or [0]:
            rows = [
                (padding + row[x : x + 32].tobytes()).ljust(32, b"\xff")
                for row in trimmed[:32]
            ]
            pixels = b"".join(rows).ljust(1024, b"\xff")
            results.append({"band": band, "x": x, "ink": ink(pixels), "pixels": pixels})
    return results


def crops(images, tight=False, stride=12, min_ink=20, limit=50):
    """Return the deduplicated, filtered crops of each image, with their class and split.

    ``images`` is the output of ``decode_listed_images``.
    """
    results = []
    for class_id, (path, image) in enumerate(images.items()):
        unique = {}
        for window in windows(image, tight, stride):
            unique.setdefault(window["pixels"], window)
        selected = dict(
            enumerate([w for w in unique.values() if w["ink"] >= min_ink][:limit], 1)
        )
        splits = ["train"] * (70 * len(selected) // 100) + ["val"] * (
            15 * len(selected) // 100
        )
        shuffled = sorted(selected, key=lambda n: md5(f"42:split:{path}:{n}"))
        for n, split in zip(shuffled, splits + ["test"] * len(selected)):
            metadata = {
                "path": path,
                "crop_no": n,
                "class_id": class_id,
                "split": split,
            }
            results.append(
                metadata | selected[n] | {"pixels_md5": md5(selected[n]["pixels"])}
            )
    return results


def _resample(pixels, inverse_map):
    row, column = (
        np.floor(pos).astype(int)
        for pos in inverse_map(*np.divmod(np.arange(1024), 32))
    )
    in_bounds = (row >= 0) & (row < 32) & (column >= 0) & (column < 32)
    return (
        np.frombuffer(pixels, np.uint8)[(32 * row + column) * in_bounds] * in_bounds
    ).tobytes()


def rotate(pixels, angle):
    cos = math.cos(math.radians(angle))
    sin = math.sin(math.radians(angle))

    def inverse_map(row, column):
        x, y = column - 15.5, row - 15.5
        return 16 + x * sin + y * cos, 16 + x * cos - y * sin

    return _resample(pixels, inverse_map)


def translate(pixels, dx, dy):
    return _resample(pixels, lambda row, column: (row - dy, column - dx))


def zoom(pixels, factor):
    return _resample(
        pixels, lambda *coords: [16 + (coord - 15.5) / factor for coord in coords]
    )


def jitter(pixels, brightness, contrast):
    def map_pixels(func, data):
        return data.translate(
            bytes(min(max(math.floor(func(v)), 0), 255) for v in range(256))
        )

    brightened = map_pixels(lambda value: brightness * value, pixels)
    mean = (sum(brightened) + 512) // 1024
    return map_pixels(lambda value: mean + contrast * (value - mean), brightened)
