"""File system operations, using Hadoop for any path Spark can read and Arrow on executors."""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop's default local file system keeps a checksum sidecar for each file, and cannot build its
# path when the file name contains a colon (e.g. a timestamp). These options bypass checksums.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileInfo(NamedTuple):
    """File metadata from a listing. ``modified`` is in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return base_name(self.path)


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path, which is not URI-encoded, to an Arrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


class Files:
    """Hadoop FileSystem wrapper that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in RAW_LOCAL_FS_OPTIONS.items():
            self._conf.set(key, value)

    def _locate(self, path: str):
        jpath = self._path_class(str(path))
        return jpath.getFileSystem(self._conf), jpath

    def exists(self, path: str) -> bool:
        hadoop_fs, jpath = self._locate(path)
        return hadoop_fs.exists(jpath)

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its file system scheme."""
        hadoop_fs, jpath = self._locate(path)
        return hadoop_fs.makeQualified(jpath).toString()

    def describe(self, path: str) -> FileInfo | None:
        """Return the file's current metadata, or None if it does not exist."""
        hadoop_fs, jpath = self._locate(path)
        if not hadoop_fs.exists(jpath):
            return None
        status = hadoop_fs.getFileStatus(jpath)
        return FileInfo(path, status.getLen(), status.getModificationTime())

    def list_files(self, folder: str, suffix: str = "") -> list[FileInfo]:
        """List files non-recursively, sorted by name. A missing folder gives an empty list."""
        hadoop_fs, jpath = self._locate(folder)
        if not hadoop_fs.exists(jpath):
            return []
        entries = (
            (status.getPath().toString(), status)
            for status in hadoop_fs.listStatus(jpath)
        )
        return sorted(
            FileInfo(path, status.getLen(), status.getModificationTime())
            for path, status in entries
            if path.endswith(suffix) and status.isFile()
        )

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under a folder that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString() for status in self._matches(folder, pattern)
        ]

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the last ``glob`` match without fetching the others from the JVM."""
        matches = self._matches(folder, pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def _matches(self, folder: str, pattern: str):
        hadoop_fs, jpath = self._locate(f"{literal_path(folder)}/{pattern}")
        return hadoop_fs.globStatus(jpath) or []

    def read_text(self, path: str) -> str:
        hadoop_fs, jpath = self._locate(path)
        stream = hadoop_fs.open(jpath)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        hadoop_fs, jpath = self._locate(path)
        stream = hadoop_fs.create(jpath, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder within one file system, failing if the target exists."""
        hadoop_fs, source_jpath = self._locate(source)
        target_jpath = self._path_class(target)
        if hadoop_fs.exists(target_jpath):
            raise FileExistsError(target)
        hadoop_fs.mkdirs(target_jpath.getParent())
        if not hadoop_fs.rename(source_jpath, target_jpath):
            raise OSError(f"could not move {source} to {target}")


class ArrowFiles:
    """Executor-side subset of ``Files`` for qualified paths on the file system of ``folder``."""

    def __init__(self, folder: str):
        self._system, arrow_path = resolve_arrow_path(folder)
        if not folder.endswith(arrow_path):
            raise ValueError(f"Arrow spells the paths of {folder} differently")
        self._scheme = folder.removesuffix(arrow_path)

    @classmethod
    def reaches(cls, folder: str) -> bool:
        """Return whether Arrow supports the folder's file system and can find the folder."""
        try:
            return cls(folder).exists(folder)
        except (OSError, ValueError, NotImplementedError):
            return False

    def exists(self, path: str) -> bool:
        return (
            self._system.get_file_info(self._inner(path)).type != fs.FileType.NotFound
        )

    def describe(self, path: str) -> FileInfo | None:
        entry = self._system.get_file_info(self._inner(path))
        return self._described(entry) if entry.is_file else None

    def list_files(self, folder: str, suffix: str = "") -> list[FileInfo]:
        entries = self._system.get_file_info(fs.FileSelector(self._inner(folder)))
        matches = (
            entry for entry in entries if entry.is_file and entry.path.endswith(suffix)
        )
        return sorted(map(self._described, matches))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self._system.create_dir(self._inner(target).rpartition("/")[0])
        self._system.move(self._inner(source), self._inner(target))

    def _inner(self, path: str) -> str:
        if not path.startswith(self._scheme):
            raise ValueError(f"{path} is not on the file system {self._scheme}")
        return path.removeprefix(self._scheme)

    def _described(self, entry: fs.FileInfo) -> FileInfo:
        return FileInfo(
            self._scheme + entry.path, entry.size, entry.mtime_ns // 1_000_000
        )
