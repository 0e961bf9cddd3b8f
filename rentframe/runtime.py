"""Runtime utilities for shared scratch storage, lineage truncation and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_RENAMES = 32

_UNKNOWN_SIZE = 2**63 - 1

# Parquet readers load a whole row group, and by default the writer only checks its size after
# the first 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_checkpoint_lock = threading.Lock()
_own_folders: set[str] = set()
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="rentframe-")
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def allocate_folder(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this run."""
    folder = f"{parent}/{unique_name(prefix)}"
    _own_folders.add(folder)
    return folder


def is_own(folder: str) -> bool:
    """Return whether ``folder`` was allocated by ``allocate_folder`` in this run."""
    return folder in _own_folders


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return allocate_folder(get_shared_folder(spark), purpose)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists on a Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is only accessible through a connector."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it doesn't exist.

    Intended for small folders, such as those holding a few versions or manifests.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def glob_last_paths(spark: SparkSession, pattern: str, count: int) -> list[str]:
    """Return the last ``count`` paths matching a glob pattern, in sorted order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return [statuses[i].getPath().toString() for i in range(len(statuses))[-count:]]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file from a Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file to a temporary path, then rename it to ``path`` once complete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(unique_name(".draft"))
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"can't publish {path}")


def discard_scratch(spark: SparkSession, folder: str, at_exit: bool = False) -> None:
    """Delete a scratch folder, either immediately or on application exit.

    Only folders allocated by ``allocate_folder`` in this run are accepted.
    """
    if not is_own(folder):
        raise ValueError(f"{folder} is not a scratch folder of this run")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)
        _own_folders.remove(folder)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file on a Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def change_extensions(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of the non-empty files that Spark has just written to a new folder.

    Renames are I/O-bound, so they run concurrently.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def rename_file(status: Any) -> None:
        path = status.getPath().toString()
        if path.endswith(old) and status.getLen():
            target_path = spark._jvm.org.apache.hadoop.fs.Path(
                path.removesuffix(old) + new
            )
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"can't rename {path}")

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, fs.listStatus(hadoop_path)))


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write ``rows`` to a compressed Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    It is kept until the application exits, unless it is written within a ``StepRunner`` step.
    ``large_rows`` uses small row groups so that readers load only a few rows at a time.
    """
    folder = passing_folder(rows.sparkSession, "rows")
    options = _SMALL_ROW_GROUP_OPTIONS if large_rows else {}
    rows.write.options(**options).parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def passing_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path with the same lifetime as ``materialise_as_table`` output."""
    folder = allocate_scratch_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    discard_scratch(spark, folder, at_exit=True)
    _step_folders.get([]).append(folder)
    return f"{folder}/data"


def detach_scratch_folder(spark: SparkSession, folder: str) -> str:
    """Move one of this run's scratch folders so it outlives its parent, and return the new path.

    It then has the same lifetime as ``materialise_as_table`` output, without rewriting the data.
    """
    if not is_own(folder):
        raise ValueError(f"{folder} is not a scratch folder of this run")
    target_path = passing_folder(spark, "rows")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target_path)[1]):
        raise OSError(f"can't move {folder}")
    _own_folders.remove(folder)
    return target_path


class StepRunner:
    """Runs steps that each depend only on the previous result, deleting intermediate data."""

    def __init__(self):
        self._latest: list[str] = []

    def run(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Materialise a step's result, then delete its temporary data and the previous result."""
        folders: list[str] = []
        token = _step_folders.set(folders)
        try:
            result_df = materialise_as_table(step())
        finally:
            _step_folders.reset(token)
        stale_folders, self._latest = self._latest + folders[:-1], folders[-1:]
        _step_folders.get([]).extend(self._latest)
        for folder in filter(is_own, stale_folders):
            discard_scratch(result_df.sparkSession, folder)
        return result_df


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum Spark's size estimates for a DataFrame's source tables, skipping unknown sizes."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the cluster."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)
