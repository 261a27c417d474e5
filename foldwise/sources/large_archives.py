"""Parallel extraction of a single ZIP file of any size, using range reads from storage.

The central directory at the end of the file is split into byte ranges, which tasks parse into one
row per member. These rows are range-partitioned by offset, and each task reads and verifies only
its own members. ZIP64 is supported, so the 4 GB and 65,535-member limits do not apply.
As in ``foldwise.sources.archives``, member names are treated as data, never as file-system paths.
"""

from __future__ import annotations

import io
import math
import re
import struct
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.operators.cleaning import REASON, accepted, get_rejected_rows
from foldwise.operators.ordering import latest_per_key
from foldwise.runtime import materialize
from foldwise.sources.direct import open_file, resolve_uri
from foldwise.sources.outputs import LARGE_ROW_OPTIONS, OutputFolder
from foldwise.sources.tables import configure_for_large_rows

# ZIP record signatures, and struct formats for the fields used here.
_ENTRY_MARK = b"PK\1\2"
_MEMBER_MARK = b"PK\3\4"
_END_MARK = b"PK\5\6"
_END_64_MARK = b"PK\6\6"
_LOCATOR_64_MARK = b"PK\6\7"
_ENTRY = "<4s4x2H4x3I3H8xI"
_MEMBER = "<4s22x2H"
_END = "<4sH6x2IH"
_END_64, _LOCATOR_64 = "<4s36x2Q", "<4s4xQ4x"
_ENTRY_SIZE, _MEMBER_SIZE, _END_SIZE = map(struct.calcsize, (_ENTRY, _MEMBER, _END))
_END_64_SIZE, _LOCATOR_64_SIZE = map(struct.calcsize, (_END_64, _LOCATOR_64))
_IN_64_BITS = 2**32 - 1
_EXTRA_64 = 1
_IS_ENCRYPTED = 0x1
_IS_UTF_8 = 0x800

_MAX_ENTRY_BYTES = _ENTRY_SIZE + 3 * 2**16
_BATCH_BYTES = 16 * 2**20
# Maximum size of a binary value in Spark.
_MAX_MEMBER_BYTES = 2**31 - 1

_ENTRY_SCHEMA = """
    path string, listed_at bigint, offset bigint, packed_size bigint, size bigint, crc bigint,
    method int, flags int"""
_FILE_SCHEMA = f"path string, content binary, {REASON} string"


@dataclass(frozen=True)
class _CentralDirectory:
    """The byte range of a central directory and the length of any data prepended to the archive."""

    uri: str
    start: int
    end: int
    prefix: int

    @classmethod
    def find(cls, uri: str) -> _CentralDirectory:
        with open_file(uri) as file:
            tail_start = max(file.size() - _LOCATOR_64_SIZE - _END_SIZE - 2**16, 0)
            tail = file.read_at(file.size() - tail_start, tail_start)
            candidates = [
                match.start() for match in re.finditer(_END_MARK, tail[: 4 - _END_SIZE])
            ]
            if not candidates:
                raise zipfile.BadZipFile(f"{uri} is cut off or no ZIP file")
            # The archive comment may contain the signature too; the real record ends at EOF.
            by_end = {
                pos + struct.unpack_from(_END, tail, pos)[-1]: pos
                for pos in candidates[::-1]
            }
            pos = by_end.get(len(tail) - _END_SIZE, candidates[-1])
            (_, disk, size, start, _), end = (
                struct.unpack_from(_END, tail, pos),
                tail_start + pos,
            )
            if (locator := tail[:pos][-_LOCATOR_64_SIZE:]).startswith(_LOCATOR_64_MARK):
                _, end = struct.unpack(_LOCATOR_64, locator)
                signature, size, start = struct.unpack(
                    _END_64, file.read_at(_END_64_SIZE, end)
                )
                if signature != _END_64_MARK:
                    raise zipfile.BadZipFile(f"{uri} has a damaged ZIP64 record")
        if disk not in (0, 2**16 - 1) or start + size > end:
            raise zipfile.BadZipFile(f"{uri} is only a part of an archive")
        return cls(uri, end - size, end, end - size - start)

    def read(self, start: int, end: int) -> bytes:
        """Read enough bytes from ``start`` to cover every entry that begins before ``end``."""
        with open_file(self.uri) as file:
            return file.read_at(min(end + _MAX_ENTRY_BYTES, self.end) - start, start)

    def cuts(self, spark: SparkSession, range_bytes: int) -> list[int]:
        """Return entry-aligned split boundaries about ``range_bytes`` apart, including both ends.

        Entries vary in length, so each task speculatively finds the start of its first entry and
        the end of its last. A candidate is accepted only if it starts where the previous range
        ended, so a name that looks like an entry costs one extra read but never changes the result.
        """

        def find_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                data = self.read(start, start + range_bytes)
                for match in re.finditer(_ENTRY_MARK, data):
                    with suppress(zipfile.BadZipFile):
                        *_, end_pos = _iter_entry_offsets(
                            data, match.start(), range_bytes
                        )
                        offsets = [[start], [start + match.start()], [start + end_pos]]
                        yield pa.record_batch(offsets, ["start", "first", "after"])
                        break

        starts = range(self.start, self.end, range_bytes)
        ranges_df = spark.range(
            self.start, self.end, range_bytes, _task_count(spark, len(starts))
        )
        candidates = ranges_df.mapInArrow(
            find_candidates, "start bigint, first bigint, after bigint"
        ).collect()
        ends = {(row.start, row.first): row.after for row in candidates}
        boundaries = [self.start]
        for start in starts:
            entry_start = boundaries[-1]
            end = min(start + range_bytes, self.end)
            if entry_start < end and (start, entry_start) not in ends:
                *_, length = _iter_entry_offsets(
                    self.read(entry_start, end), 0, end - entry_start
                )
                ends[start, entry_start] = entry_start + length
            if entry_start < end:
                boundaries.append(ends[start, entry_start])
        return boundaries


def _task_count(spark: SparkSession, num_ranges: int) -> int:
    return max(min(num_ranges, spark.sparkContext.defaultParallelism), 1)


def _iter_entry_offsets(data: bytes, pos: int, end: int) -> Iterator[int]:
    """Yield the offset of each entry starting in ``[pos, end)``, then the end of the last entry."""
    while pos < min(end, len(data)):
        if not data.startswith(_ENTRY_MARK, pos) or pos + _ENTRY_SIZE > len(data):
            raise zipfile.BadZipFile("the archive's directory is damaged")
        yield pos
        pos += _ENTRY_SIZE + sum(struct.unpack_from(_ENTRY, data, pos)[6:9])
    if pos > len(data):
        raise zipfile.BadZipFile("the archive's directory is cut off")
    yield pos


def _parse_entry(data: bytes, entry_offset: int, prefix_size: int) -> dict:
    """Parse a central directory entry into a row matching ``_ENTRY_SCHEMA``."""
    fields = struct.unpack_from(_ENTRY, data)
    _, flags, method, crc, compressed_size, size, name_len, extra_len, _, offset = (
        fields
    )
    entry = {"size": size, "packed_size": compressed_size, "offset": offset}
    name = data[_ENTRY_SIZE:][:name_len]
    extra = data[_ENTRY_SIZE + name_len :][:extra_len]
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<2H", extra)
        if header_id == _EXTRA_64:
            zip64_fields = [
                field for field, value in entry.items() if value == _IN_64_BITS
            ]
            entry |= zip(
                zip64_fields, struct.unpack_from(f"<{len(zip64_fields)}q", extra, 4)
            )
        extra = extra[4 + length :]
    entry["offset"] += prefix_size
    path = name.decode("utf-8" if flags & _IS_UTF_8 else "cp437", "backslashreplace")
    return dict(
        entry, path=path, listed_at=entry_offset, crc=crc, method=method, flags=flags
    )


def _extract_member(file: io.BufferedReader, entry: dict, archive_size: int) -> dict:
    """Return a member's verified ``content`` or rejection ``reason``. Storage errors propagate."""
    if max(entry["size"], entry["packed_size"]) > _MAX_MEMBER_BYTES:
        return {REASON: "too large"}
    if entry["flags"] & _IS_ENCRYPTED:
        return {REASON: "encrypted"}
    if not 0 <= entry["offset"] <= archive_size - _MEMBER_SIZE - entry["packed_size"]:
        return {REASON: "lies outside the archive"}
    file.seek(entry["offset"])
    signature, *field_lengths = struct.unpack(_MEMBER, file.read(_MEMBER_SIZE))
    if signature != _MEMBER_MARK:
        return {REASON: "damaged header"}
    file.read(sum(field_lengths))
    compressed = io.BytesIO(file.read(entry["packed_size"]))
    member = zipfile.ZipInfo(entry["path"])
    member.compress_type, member.compress_size = entry["method"], entry["packed_size"]
    member.file_size, member.CRC = entry["size"], entry["crc"]
    try:
        return {
            "content": zipfile.ZipExtFile(compressed, "r", member).read(
                entry["size"] + 1
            )
        }
    except MemoryError:
        raise
    except Exception as error:
        # Each compression codec raises its own exception types for corrupt data.
        return {REASON: f"{type(error).__name__}: {error}"}


def list_archive(
    spark: SparkSession, location: str, range_bytes: int = 2**22
) -> DataFrame:
    """Return one row per central directory entry, with its ``path``, ``size`` and ``offset``."""
    directory = _CentralDirectory.find(resolve_uri(spark, location))
    boundaries = directory.cuts(spark, range_bytes)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def parse_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            start, end = boundaries[index : index + 2]
            data = directory.read(start, end)
            spans = pairwise(_iter_entry_offsets(data, 0, end - start))
            entries = [
                _parse_entry(data[pos:stop], start + pos, directory.prefix)
                for pos, stop in spans
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)

    ranges_df = spark.range(
        len(boundaries) - 1, numPartitions=_task_count(spark, len(boundaries) - 1)
    )
    return ranges_df.mapInArrow(parse_ranges, _ENTRY_SCHEMA)


def scan_archive(
    spark: SparkSession, location: str, task_bytes: int = 2**27
) -> DataFrame:
    """Return each ZIP member's ``path`` with its verified ``content`` or a rejection ``reason``.

    Folder entries are skipped, and duplicate paths resolve to the last entry. A corrupt member does
    not affect the others, but a corrupt central directory raises an error. Each task extracts about
    ``task_bytes``, one member at a time; this setting does not affect the result.
    """
    entries_df = list_archive(spark, location, math.ceil(task_bytes / 32))
    files_df = entries_df.where(~col("path").endswith("/"))
    members_df = materialize(latest_per_key(files_df, ["path"], ["listed_at"]))
    count, total_bytes = members_df.agg(
        F.count("*"), F.sum(least("size", lit(2**31)))
    ).first()
    num_tasks = min(
        max((total_bytes or 0) // task_bytes, _task_count(spark, count)), count or 1
    )
    uri = resolve_uri(spark, location)
    schema = to_arrow_schema(StructType.fromDDL(_FILE_SCHEMA))

    def extract_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        with io.BufferedReader(open_file(uri), 2**20) as file:
            archive_size = file.raw.size()
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                results.append(entry | _extract_member(file, entry, archive_size))
                if (
                    buffered_bytes := buffered_bytes + entry["size"] + 1024
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(results, schema)
                    results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, schema)

    sorted_df = members_df.repartitionByRange(num_tasks, "offset").sortWithinPartitions(
        "offset"
    )
    return sorted_df.mapInArrow(extract_members, _FILE_SCHEMA)


def load_archive(
    location: str, folder: OutputFolder, table: str, **options
) -> DataFrame:
    """Write a ZIP file's members to ``table`` and return the valid ones' ``path`` and ``content``.

    Invalid members are listed in ``rejected_members``. ``options`` are passed to ``scan_archive``.
    """
    configure_for_large_rows(folder.spark)
    members_df = folder.write(
        table, scan_archive(folder.spark, location, **options), **LARGE_ROW_OPTIONS
    )
    folder.write(
        "rejected_members", get_rejected_rows(members_df).select("path", REASON)
    )
    return accepted(members_df)
