"""Utilities for folders and intermediate tables on the cluster's shared file system."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dewline.session import is_local

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders of a block", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions may omit it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dewline-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder to use as a job's default output path."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create an empty folder that is deleted when its `scratch_scope` or the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates in the block and delete them on exit."""
    token = _scoped_scratch_folders.set(scratch_folders := [])
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            delete_folder(spark, folder)


def delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder, which the caller must have created in this run."""
    fs, path = _resolve_hadoop_path(spark, own_folder)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back.

    The data survives executor loss, but not application exit.
    """
    spark = df.sparkSession
    table_path = f"{create_scratch_folder(spark, get_shared_folder(spark))}/rows"
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def write_atomic_if_absent(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> bool:
    """Atomically create `name` in `folder`, unless it already exists.

    `write` writes to a hidden staging path, which readers ignore until it is renamed into place.
    Returns whether this call performed the write.
    """
    if exists(spark, f"{folder}/{name}"):
        return False
    staging_path = f"{folder}/_writing-{uuid.uuid4().hex}"
    write(staging_path)
    rename(spark, staging_path, f"{folder}/{name}")
    return True


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small UTF-8 file if it does not exist, without running a Spark job."""

    def write(location: str) -> None:
        fs, path = _resolve_hadoop_path(spark, location)
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    write_atomic_if_absent(spark, folder, name, write)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, without running a Spark job."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch_files(spark: SparkSession, folder: str) -> None:
    """Set the modification time of a folder's files to the current time."""
    fs, path = _resolve_hadoop_path(spark, folder)
    now_ms = time.time_ns() // 1_000_000
    for status in fs.listStatus(path):
        fs.setTimes(status.getPath(), now_ms, -1)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def ensure_path_exists(spark: SparkSession, location: str) -> str:
    """Create a folder at `location` if the path does not exist, and return `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        fs.mkdirs(path)
    return location


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` partition folders, sorted lexicographically."""
    fs, path = _resolve_hadoop_path(spark, f"{folder}/{column}=*")
    names = [status.getPath().getName() for status in fs.globStatus(path) or []]
    return sorted(name.removeprefix(f"{column}=") for name in names)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop FileSystem and Path via the JVM; PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
