"""Session-level helpers: shared storage, checkpointing, size checks and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json
from pyspark.sql.types import NumericType

BROADCAST_BYTES = 32 * 2**20
BROADCAST_BYTES_KEY = "spark.foldwise.broadcastBytes"

# Per-row overhead in a broadcast hash table, regardless of row width.
_MIN_ROW_BYTES = 32

# Spark starts a scan task per 4 MB, so less than this per core leaves half of the cores idle.
SPREAD_BYTES_PER_CORE = 2 * 2**20

_active_checkpoint_scope: ContextVar[TemporaryCheckpoints | None] = ContextVar(
    "block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every node can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts until Python
    exits. On a cluster a local folder would vanish with its machine, so there the setting is
    required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldwise-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpoint_df = _with_bounded_size_estimate(df.checkpoint())
    if scope := _active_checkpoint_scope.get():
        scope._made.append(checkpoint_df)
    return checkpoint_df


def _with_bounded_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it is unrealistically large.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of its inputs'.
    Over a chain of joins and checkpoints it grows until planning takes longer than execution.
    """
    spark = checkpoint_df.sparkSession
    plan = checkpoint_df._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpoint_df
    unsized_jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(unsized_jdf, spark)


class TemporaryCheckpoints:
    """Context manager that deletes the checkpoints ``materialize`` created in its scope on exit.

    Spark retains checkpoints indefinitely, so a loop would leave a copy of its data per iteration.
    Only checkpoints this thread created in the scope are deleted; they cannot be read afterwards.
    """

    def __enter__(self) -> TemporaryCheckpoints:
        self._made: list[DataFrame] = []
        self._outer = _active_checkpoint_scope.get()
        _active_checkpoint_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_checkpoint_scope.set(self._outer)
        self.drop_all_but(None)

    def keep(self, checkpoint_df: DataFrame) -> DataFrame:
        """Retain a checkpoint beyond this scope, transferring it to the enclosing scope if any."""
        self._made.remove(checkpoint_df)
        if self._outer:
            self._outer._made.append(checkpoint_df)
        return checkpoint_df

    def drop_all_but(self, retained_df: DataFrame | None) -> None:
        """Immediately delete all of this scope's checkpoints except ``retained_df``."""
        for checkpoint_df in [df for df in self._made if df is not retained_df]:
            self._made.remove(checkpoint_df)
            spark = checkpoint_df.sparkSession
            rdd = checkpoint_df._jdf.queryExecution().logical().rdd()
            path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile().get())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Create a session with the same config that deletes shuffle files as soon as a query ends.

    Otherwise they remain until garbage collection, and a loop of heavy shuffles fills the disks.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return session


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the duration of a block that reads it several times."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that the optimiser expects to be large has enough partitions and is not shuffled.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores, *keys)
        if estimated_bytes < cores * SPREAD_BYTES_PER_CORE
        else df
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes: ``spark.foldwise.broadcastBytes``, 32 MB by default."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within ``get_broadcast_limit``."""
    limit = get_broadcast_limit(df.sparkSession)
    if all(isinstance(field.dataType, NumericType) for field in df.schema):
        return df.count() * (_MIN_ROW_BYTES + 8 * len(df.columns)) <= limit
    row_bytes = octet_length(to_json(struct("*"))) + _MIN_ROW_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the broadcast limit, otherwise a sort-merge join.

    The merge hint stops Spark from broadcasting a table whose size it underestimates.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising instead of truncating if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
