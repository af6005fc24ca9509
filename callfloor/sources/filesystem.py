"""File listing and small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from callfloor.errors import InputError


@dataclass(frozen=True)
class FileEntry:
    """A file or directory in a listing."""

    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def _to_file_entry(status: Any) -> FileEntry:
    return FileEntry(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the pattern."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def find_next_file_number(exists: Callable[[int], bool]) -> int:
    """Find the next file number by exponential search to avoid a full listing. Numbers must be contiguous from 1."""
    upper_bound = 1
    while exists(upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound),
        True,
        lo=upper_bound // 2 + 1,
        key=lambda number: not exists(number),
    )


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match the pattern."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return list(map(_to_file_entry, filesystem.globStatus(hadoop_path) or []))


def list_files(
    spark: SparkSession, pattern: str, name_filter: str = "*"
) -> list[FileEntry]:
    """List matching files and files directly inside matching directories, including empty and hidden ones."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    hadoop = spark._jvm.org.apache.hadoop.fs
    matches = filesystem.globStatus(hadoop_path)
    if not matches:
        return []
    statuses = filesystem.listStatus(
        hadoop.FileUtil.stat2Paths(matches), hadoop.GlobFilter(name_filter)
    )
    return [_to_file_entry(status) for status in statuses if status.isFile()]


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, decompressing it if its extension indicates a codec."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        filesystem.getConf()
    ).getCodec(hadoop_path)
    raw_stream = filesystem.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(size))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a settings file."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise InputError(f"file not found: {path}")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def read_json(
    spark: SparkSession, path: str, key_aliases: Mapping[str, str] | None = None
) -> dict[str, Any]:
    """Read a JSON object from a small file, replacing keys at any depth with their aliases."""

    def rename_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        return {(key_aliases or {}).get(key, key): value for key, value in pairs}

    try:
        content = json.loads(read_text(spark, path), object_pairs_hook=rename_keys)
    except json.JSONDecodeError as error:
        raise InputError(f"{path} is not valid JSON: {error}") from error
    if not isinstance(content, dict):
        raise InputError(f"{path} does not hold a JSON object")
    return content


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file, pretty-printed for manual editing."""
    write_bytes(
        spark, path, (json.dumps(content, ensure_ascii=False, indent=2) + "\n").encode()
    )


def write_json_atomically(spark: SparkSession, path: str, content: Any) -> bool:
    """Write a small JSON file atomically by renaming a temporary file. Return ``False`` if the target exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return not filesystem.exists(hadoop_path) and filesystem.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, raising ``InputError`` if it already exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise InputError(f"{path} exists already")
    if filesystem.getUri().getScheme() == "file":
        # The default local file system stores a checksum, which would fail verification after a manual edit.
        filesystem = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            filesystem.getConf()
        ).getRaw()
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary directory, deleted at the end of a ``with`` block or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._filesystem, self._folder = _get_fs_and_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._filesystem.mkdirs(self._folder)
        self._filesystem.deleteOnExit(self._folder)
        self.path: str = self._filesystem.makeQualified(self._folder).toString()

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._filesystem.cancelDeleteOnExit(self._folder)
        self._filesystem.delete(self._folder, True)
