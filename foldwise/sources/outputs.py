"""Versioned storage for job outputs: Parquet tables, saved models and JSON documents.

Each write goes to a new numbered version directory and is then committed with a marker file.
Readers see only committed versions, so a failed job never exposes partial output, and a rerun
supersedes earlier results without deleting them. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, xxhash64
from pyspark.sql.types import StructType

from foldwise.operators.ordering import latest_per_key
from foldwise.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    get_checkpoint_dir,
)

log = logging.getLogger(__name__)

# Parquet options for rows that hold a file, an image or many weights. Dictionary encoding does not
# help, and they can compress so well that a default row group would not fit in a reader's memory.
LARGE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "256",
    "parquet.enable.dictionary": "false",
}

_COMPLETE = "_COMPLETE"
_DETAILS_FILE = "_details.json"
_VERSION_PATTERN = re.compile(r"\d{8}-[0-9a-f]+")


def _row_identity(key_cols: Sequence[str]) -> list[Column]:
    return [struct(*key_cols).alias("key"), col("_metadata.file_name")]


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of all rows and columns, independent of row order, to compare inputs."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(28, 0)"))
    ).first()
    return f"{count}:{hash_sum}"


class OutputFolder:
    """Named outputs under one path on any file system that Spark can write to.

    Write methods pass their ``options``, such as ``partitionBy``, to ``DataFrameWriter.save``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: dict[str, list[str]] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, path: str | None = None
    ) -> OutputFolder:
        """Return the output folder at ``path``, defaulting to a new scratch folder for this run."""
        if path is None:
            path = cls.scratch(spark, job_name).path
            log.warning("%s was given no output_dir and writes to %s", job_name, path)
        return cls(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> OutputFolder:
        """Return a uniquely named folder under the shared checkpoint directory."""
        return cls(spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}")

    def subfolder(self, name: str) -> OutputFolder:
        """Return a nested output folder, e.g. for one of several trials."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def claim(self, name: str, **run_info) -> None:
        """Record a resumable run's settings and input, or validate them against the saved record.

        Completed stages are reused, so resuming with different values would return stale results.
        """
        name, run_info = f"runs/{name}", json.loads(json.dumps(run_info))
        if not self.has(name):
            self.save(name, run_info)
        saved = self.load(name)
        if changed := sorted(
            key for key in run_info | saved if run_info.get(key) != saved.get(key)
        ):
            raise ValueError(f"{self.path} holds a run with other {', '.join(changed)}")

    def has(self, *names: str) -> bool:
        """Return whether every named output has a committed version."""
        return all(map(self._latest, names))

    def save(self, name: str, document: Mapping) -> None:
        """Store a JSON document, such as a fitted model's parameters."""
        self._publish(name, self._new_version(name), document=document)

    def load(self, name: str) -> dict:
        """Load the latest document under ``name``, whether saved alone or written with a table."""
        return self._details(self._required(name))["document"]

    def write(
        self, name: str, df: DataFrame, document: Mapping | None = None, **options
    ) -> DataFrame:
        """Replace a table with ``df`` and return it as read back from storage."""
        version = self._new_version(name)
        df.write.save(version, format="parquet", **options)
        self._publish(name, version, document=document, schema=df.schema.jsonValue())
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def stage(self, name: str, build: Callable[[], DataFrame], **options) -> DataFrame:
        """Run a stage of a resumable job, building its table only if it is not yet committed."""
        return (
            self.read(name) if self.has(name) else self.write(name, build(), **options)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str] = (),
    ) -> None:
        """Upsert ``df`` into a table, keeping the row with the greatest ``order_cols`` per key.

        Only files that contain an outdated row are rewritten; new keys cause no rewrites. The
        operation is idempotent and independent of call order, so a batch can safely be replayed
        after a failure. Do not mix ``write`` and ``upsert`` on the same table.
        """
        self.upsert_unique(
            name, latest_per_key(df, key_cols, order_cols), key_cols, order_cols
        )

    def upsert_unique(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str] = (),
        **options,
    ) -> None:
        """Upsert rows already unique on ``key_cols``, skipping the deduplication shuffle."""
        version = self._new_version(name)
        schema = df.schema
        existing_files = self._files_of(self.read(name)) if self.has(name) else []
        new_files = self._write_files(df, f"{version}/added", options)
        files = existing_files + new_files
        if existing_files:
            outdated_df = materialize(
                self._outdated(
                    name, existing_files, new_files, schema, key_cols, order_cols
                )
            )
            touched_files = {
                row.file_name
                for row in outdated_df.select("file_name").distinct().collect()
            }
            files = [
                file for file in files if file.rpartition("/")[2] not in touched_files
            ]
            if touched_files:
                touched_df = self._scan(
                    name, sorted({*existing_files, *new_files} - {*files}), schema
                )
                keyed_df = touched_df.select(
                    *_row_identity(key_cols), struct("*").alias("row")
                )
                retained_df = keyed_df.join(
                    broadcast_if_small(outdated_df), outdated_df.columns, "left_anti"
                )
                files += self._write_files(
                    retained_df.select("row.*"), f"{version}/kept", options
                )
        self._publish(name, version, schema=schema.jsonValue(), files=files)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table as a plain scan."""
        version = self._required(name)
        metadata = self._details(version)
        schema = StructType.fromJson(metadata["schema"])
        if "files" in metadata:
            return self._scan(name, metadata["files"], schema)
        return self.spark.read.schema(schema).parquet(version).select(*schema.names)

    def drop_own_superseded(self, name: str) -> None:
        """Delete the superseded versions of an output that were written by this instance."""
        self.drop_own(name, but=self._latest(name))

    def drop_own(self, name: str, but: str | None = None) -> None:
        """Delete the versions of an output written by this instance, except version ``but``."""
        written_paths = self._written.get(name, [])
        for path in [path for path in written_paths if path != but]:
            self._files.delete(self._to_path(path), True)
            written_paths.remove(path)

    def _outdated(
        self,
        name: str,
        existing_files: Sequence[str],
        new_files: Sequence[str],
        schema: StructType,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
    ) -> DataFrame:
        """Return the key and file name of each superseded row. Ties keep the existing row."""

        def scan_row_versions(files: Sequence[str], is_stored: bool) -> DataFrame:
            sort_key = struct(*order_cols, lit(is_stored).alias("is_stored")).alias(
                "age"
            )
            return self._scan(name, files, schema).select(
                *_row_identity(key_cols), sort_key
            )

        new_df = scan_row_versions(new_files, False)
        matched_df = scan_row_versions(existing_files, True).join(
            broadcast_if_small(new_df.select("key")), "key", "left_semi"
        )
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("age")))
        ranked_df = matched_df.union(new_df).withColumn("place", row_number)
        return ranked_df.filter(col("place") > 1).select("key", "file_name")

    def _write_files(self, df: DataFrame, path: str, options: Mapping) -> list[str]:
        df.write.save(path, format="parquet", **options)
        return self._files_of(self.spark.read.schema(df.schema).parquet(path))

    @staticmethod
    def _files_of(df: DataFrame) -> list[str]:
        """List an upserted table's files as '<version>/<part>/<file>' to keep it relocatable."""
        return ["/".join(file.split("/")[-3:]) for file in df.inputFiles()]

    def _scan(self, name: str, files: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}/{file}" for file in files)
        )

    def _new_version(self, name: str) -> str:
        next_version = (
            max((int(version[:8]) for version in self._versions(name)), default=0) + 1
        )
        return f"{self.path}/{name}/{next_version:08d}-{uuid.uuid4().hex[:12]}"

    def _publish(self, name: str, version: str, **metadata) -> None:
        self._create(f"{version}/{_DETAILS_FILE}", json.dumps(metadata).encode())
        self._create(f"{version}/{_COMPLETE}", b"")
        # Upserted versions are never deleted, because later versions still reference their files.
        if "files" not in metadata:
            self._written.setdefault(name, []).append(version)

    def _versions(self, name: str) -> list[str]:
        folder = self._to_path(f"{self.path}/{name}")
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(filter(_VERSION_PATTERN.fullmatch, names))

    def _latest(self, name: str) -> str | None:
        """Return the path of the latest committed version, if any."""
        paths = (
            f"{self.path}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        committed_paths = (
            path
            for path in paths
            if self._files.exists(self._to_path(f"{path}/{_COMPLETE}"))
        )
        return next(committed_paths, None)

    def _required(self, name: str) -> str:
        version = self._latest(name)
        if version is None:
            raise FileNotFoundError(
                f"{self.path} has no complete output named {name!r}"
            )
        return version

    def _create(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._to_path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _details(self, version: str) -> dict:
        stream = self._files.open(self._to_path(f"{version}/{_DETAILS_FILE}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
