"""Spark session helpers: shared scratch space, checkpointing, caching and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.files import ManagedDirectory

CONCURRENT_JOBS = 8
_NARROW_ROWS_PER_TASK = 100_000


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    scratch_dir = ManagedDirectory(spark, _checkpoint_root(spark), f"farelake-{label}")
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a temp directory URI. Only valid in local mode, where tasks share a filesystem."""
    return f"file:{tempfile.mkdtemp(prefix='farelake-')}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` as Parquet and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space and read them back, truncating the lineage.

    The result survives executor loss. It also has size statistics, so Spark broadcasts it in a
    join if it is under `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
    """
    return store(rows, f"{create_scratch_dir(rows.sparkSession, 'step')}/rows")


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect the named aggregates as observed metrics in the same job."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse inside a `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, with a minimum of one per core."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if a scan has too few splits, as with a single gzip file."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing one small file per split."""
    return rows.hint("rebalance")


def size_partitions(
    rows: DataFrame, count: int, per_task: int = _NARROW_ROWS_PER_TASK
) -> DataFrame:
    """Coalesce to `ceil(count / per_task)` partitions or one per core, whichever is larger.

    The shuffle partition count is sized for the session's largest table. Unless AQE coalesces
    them, a small result costs a task and a file per partition, as does every downstream read.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, -(-count // per_task)))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
