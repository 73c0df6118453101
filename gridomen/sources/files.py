"""Directory listing and small-file I/O on any file system Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from gridomen.errors import InputError


@dataclass(frozen=True)
class FileInfo:
    """Metadata for a listed file: relative path, full path, URI and a ``size@mtime`` stamp."""

    relative_path: str
    path: str
    uri: str
    stamp: str

    @property
    def name(self) -> str:
        """The file's base name."""
        return self.relative_path.rpartition("/")[2]

    @property
    def awkward(self) -> bool:
        """Whether Spark's readers would skip or fail on this file because of its name."""
        return (
            self.name.startswith((".", "_"))
            or self.name.endswith("._COPYING_")
            or ":" in self.relative_path
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper for Hadoop file operations that have no DataFrame equivalent."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._class("org.apache.hadoop.fs.Path")

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str, description: str) -> None:
        """Raise an ``InputError`` that includes ``description`` if ``path`` does not exist."""
        if not self.exists(path):
            raise InputError(f"{description} is missing: {path}")

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def find(
        self, directory: str, name_contains: str, recursive: bool
    ) -> list[FileInfo]:
        """List the files whose base name contains ``name_contains``, sorted by path."""
        fs, root = self._locate(directory)
        matches, pending_dirs = [], [("", root)]
        while pending_dirs:
            prefix, dir_path = pending_dirs.pop()
            for status in fs.listStatus(dir_path):
                path = status.getPath()
                name = path.getName()
                if status.isDirectory():
                    if recursive:
                        pending_dirs.append((f"{prefix}{name}/", path))
                elif name_contains in name:
                    full_path = path.toString()
                    uri = self._path_class(full_path).toUri().toString()
                    matches.append(
                        FileInfo(
                            prefix + name,
                            full_path,
                            uri,
                            f"{status.getLen()}@{status.getModificationTime()}",
                        )
                    )
        return sorted(matches, key=lambda file: file.relative_path)

    def compression_suffix(self, path: str) -> str:
        """Return the extension of the codec Spark infers from the file name, or an empty string."""
        codec = self._codec(path)
        return codec.getDefaultExtension() if codec else ""

    def first_line(self, path: str) -> tuple[str | None, str]:
        """Return a UTF-8 file's first line (None if empty) and the suffix of its actual compression.

        Raises ``OSError`` if the file cannot be opened.
        """
        for suffix in dict.fromkeys([self.compression_suffix(path), ""]):
            with suppress(Py4JJavaError), closing(self._open(path)) as raw_stream:
                stream = (
                    self._codec(path).createInputStream(raw_stream)
                    if suffix
                    else raw_stream
                )
                stream_reader = self._class("java.io.InputStreamReader")(
                    stream, "UTF-8"
                )
                with closing(
                    self._class("java.io.BufferedReader")(stream_reader)
                ) as reader:
                    line = reader.readLine()
                return line and line.removeprefix("\ufeff"), suffix
        raise OSError(f"cannot open {path}")

    def copy(self, src_path: str, dest_path: str) -> None:
        """Copy a file byte for byte. The destination must not exist."""
        fs, hadoop_path = self._locate(dest_path)
        copy_bytes = self._class("org.apache.hadoop.io.IOUtils").copyBytes
        copy_bytes(
            self._open(src_path), fs.create(hadoop_path, False), self._conf, True
        )

    def _codec(self, path: str):
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)
        return codec_factory.getCodec(self._path_class(path))

    def _open(self, path: str):
        """Open a file, skipping the checksum if a colon in a local name makes its checksum path invalid."""
        fs, hadoop_path = self._locate(path)
        if ":" in hadoop_path.getName() and fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        return fs.open(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(bytearray(content))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it on exit."""
        path = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def publish(self, staging_path: str, dest_path: str) -> None:
        """Atomically rename a staged file or directory to ``dest_path``, which must not exist."""
        fs, hadoop_path = self._locate(dest_path)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(staging_path), hadoop_path
        ):
            raise FileExistsError(
                f"could not publish {dest_path}; is another job writing there?"
            )
