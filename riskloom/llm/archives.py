"""Manifest-based commit protocol for binary files written directly by tasks, tolerant of executor loss.

Each task attempt writes uniquely named files and returns them as rows. Spark commits the rows of one
attempt per task to the folder's manifest, and readers open only the files listed there. Output of failed or
speculative attempts is therefore never read, and data files are never renamed, which suits object stores.
"""

import uuid
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import Folder


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder, so that tasks resolve it to the same location as Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def create_archive_folder(spark: SparkSession, folder: str) -> str:
    """Create an archive folder and return its qualified URI. Raises ``FileExistsError`` if it has a manifest."""
    target = Folder(spark, folder)
    if target.has("manifest"):
        raise FileExistsError(f"{folder} holds an archive already")
    target.create()
    return qualify_path(spark, folder)


def commit_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Execute ``files_df`` to write the files, then publish its rows as the manifest once all writes succeed."""
    target = Folder(files_df.sparkSession, folder)
    staging_path = target.draft()
    files_df.write.parquet(staging_path)
    target.publish(staging_path, "manifest")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def new_file_name(suffix: str) -> str:
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    uri = urlparse(path)
    if uri.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path)


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)
