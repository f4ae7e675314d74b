"""File listing and small-file I/O on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def overwrite_writer(
    df: DataFrame, path: str, partition_col: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites previous output at ``path``. Raise if the path contains anything else."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if fs.exists(hadoop_path):
        patterns = "/[!_.]*", f"/{partition_col}=*" if partition_col else "/part-*"
        visible_count, part_count = (
            len(fs.globStatus(hadoop_path.suffix(pattern)) or [])
            for pattern in patterns
        )
        if fs.isFile(hadoop_path) or visible_count > part_count:
            raise FileExistsError(
                f"{path} holds something other than an earlier output"
            )
    writer = df.write.mode("overwrite")
    return (
        writer.partitionBy(partition_col).option("partitionOverwriteMode", "static")
        if partition_col
        else writer
    )


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    path_uri, folder_uri = (
        fs.makeQualified(p).toString()
        for fs, p in (
            resolve_hadoop_path(spark, path),
            resolve_hadoop_path(spark, folder),
        )
    )
    return f"{path_uri}/".startswith(f"{folder_uri}/")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders matching a glob pattern, sorted by path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        FileEntry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
