"""Direct reads from shared storage on executors, for models and files too large to ship to tasks.

Tasks read through PyArrow, which opens mounted directories, HDFS, S3, Google Cloud Storage and
Azure with the executor environment's credentials. Access is read-only, so tasks are safe to retry.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_ROWS_PER_BATCH = 2**16


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(jpath)
        .toUri()
        .toString()
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    # Hadoop does not percent-encode non-ASCII characters, and uses the s3a/s3n schemes for S3.
    encoded_uri = re.sub(
        r"[^\x00-\x7F]+", lambda match: "%" + match[0].encode().hex("%"), uri
    )
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", encoded_uri))
    return fs.open_input_file(path)


@dataclass(frozen=True)
class StoredTable:
    """A reference to a Parquet table by its file URIs, so that only those are sent to tasks."""

    files: tuple[str, ...]

    @classmethod
    def of(cls, scan_df: DataFrame) -> StoredTable:
        """Build a reference from a plain scan of an unpartitioned table written by one job."""

        def parse_part_numbers(uri: str) -> list[int]:
            return list(
                map(int, re.search(r"part-(\d+)[^/]*-c(\d+)[^/]*$", uri).groups())
            )

        return cls(tuple(sorted(scan_df.inputFiles(), key=parse_part_numbers)))

    def batches(
        self, columns: Sequence[str], batch_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches of at most ``batch_size`` rows, in write order."""
        for uri in self.files:
            with open_file(uri) as file:
                reader = pq.ParquetFile(file, buffer_size=2**22, pre_buffer=False)
                yield from reader.iter_batches(
                    batch_size, columns=columns, use_threads=False
                )


def scan_in_file_order(scan_df: DataFrame) -> DataFrame:
    """Scan a ``StoredTable`` in order, one partition per file. Spark's own scan sorts by size."""
    files = StoredTable.of(scan_df).files
    columns = scan_df.columns

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_files = tuple(files[index] for index in batch["id"].to_pylist())
            yield from StoredTable(batch_files).batches(columns, _ROWS_PER_BATCH)

    indices_df = scan_df.sparkSession.range(
        len(files), numPartitions=max(len(files), 1)
    )
    return indices_df.mapInArrow(read_files, scan_df.schema)


def rebatch_arrays(arrays: Iterable[pa.Array], batch_size: int) -> Iterator[pa.Array]:
    """Concatenate arrays into batches of about ``batch_size`` rows to amortise model reads."""
    buffer, row_count = [], 0
    for array in arrays:
        buffer.append(array)
        if (row_count := row_count + len(array)) >= batch_size:
            yield pa.concat_arrays(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_arrays(buffer)
