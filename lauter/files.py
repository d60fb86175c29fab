"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lauter.session import SHUFFLE_CLEANUP_SETTINGS, SIZE_BASED_SCAN_SETTINGS, settings


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_data(name: str) -> bool:
    """Return whether readers treat a file or directory with this name as table data."""
    return not name.startswith(("_", "."))


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` into ``target`` alongside existing files, preserving relative paths."""
    ensure_directory(spark, target)
    fs, source_path = _get_fs_and_path(spark, source)
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def move_recursively(source_dir, target_dir) -> None:
        for path in (status.getPath() for status in fs.listStatus(source_dir)):
            if is_data(name := path.getName()):
                target_path = path_class(target_dir, name)
                if fs.isDirectory(target_path):
                    move_recursively(path, target_path)
                elif not fs.rename(path, target_path):
                    raise OSError(f"could not move {path} to {target_path}")

    move_recursively(source_path, path_class(target))


def ensure_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory if needed, so that readers see an empty table instead of a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_shared_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lauter-"))
    return sc.getCheckpointDir()


def _create_unique_directory(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    ensure_directory(spark, folder)
    return folder


def _delete_owned_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def create_scratch_directory(spark: SparkSession, label: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    scratch_dir = _create_unique_directory(spark, get_shared_directory(spark), label)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a hidden temporary directory. It is deleted on success and kept if the block raises."""
    scratch_dir = _create_unique_directory(
        spark, parent or get_shared_directory(spark), "_scratch"
    )
    yield scratch_dir
    _delete_owned_directory(spark, scratch_dir)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, and unlike ``checkpoint()`` it gives downstream steps column
    pruning and accurate size statistics. Without a ``folder``, the files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_directory(spark, 'stage')}/{uuid.uuid4().hex}"
    with settings(spark, SIZE_BASED_SCAN_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized_in_turn(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for loops in which each iteration depends only on the previous result.

    Each call deletes the previous result and the intermediate shuffle files, keeping disk usage bounded.
    """
    with scratch_folder(spark) as scratch_dir, settings(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        iteration_dirs: list[str] = []

        def materialize_iteration(df: DataFrame) -> DataFrame:
            iteration_dirs.append(_create_unique_directory(spark, scratch_dir, "turn"))
            materialized_df = materialize(df, iteration_dirs[-1])
            if len(iteration_dirs) > 1:
                _delete_owned_directory(spark, iteration_dirs.pop(0))
            return materialized_df

        yield materialize_iteration
