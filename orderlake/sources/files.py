"""Hadoop FileSystem helpers for marker files and small config files (HDFS, S3, local)."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small file, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``parent`` that contain ``file_name``."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/{file_name}")
    return sorted(
        match.getPath().getParent().getName() for match in fs.globStatus(pattern) or ()
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        match.getPath().getName() for match in fs.globStatus(hadoop_path) or ()
    )


def list_nonempty_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the non-empty files under ``folder`` as sorted relative paths."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    root = fs.makeQualified(hadoop_path).toString()
    file_iter = fs.listFiles(hadoop_path, True)
    relative_paths = []
    while file_iter.hasNext():
        if (status := file_iter.next()).getLen():
            relative_paths.append(status.getPath().toString().removeprefix(f"{root}/"))
    return sorted(relative_paths)


def concat_files(
    spark: SparkSession,
    parts: Sequence[str],
    path: str,
    header: str,
    footer: str,
    skip: int,
) -> None:
    """Concatenate ``parts`` into one file between ``header`` and ``footer``, without loading them into memory.

    The leading ``skip`` bytes of the first part are omitted.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        output_stream.write(header.encode())
        for index, part in enumerate(parts):
            part_fs, part_path = _get_fs_and_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.seek(0 if index else skip)
                input_stream.transferTo(output_stream)
        output_stream.write(footer.encode())


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
