"""Filesystem utilities for operations that Spark's readers and writers do not cover."""

import os
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved the same way Spark would resolve it."""
    if urlsplit(path).scheme:
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"a path on {default_fs} must be absolute: {path}")
    return default_fs.rstrip("/") + path


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for a qualified URI and the path within that filesystem."""
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.strip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest.rstrip('/')}"
    )


def make_folder(uri: str) -> None:
    """Create the directory at a qualified URI, including its parents, if it does not exist."""
    filesystem, fs_path = resolve_filesystem(uri)
    filesystem.create_dir(fs_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, fs_path = resolve_filesystem(qualify_path(spark, path))
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def list_folder(
    spark: SparkSession, folder: str, recursive: bool = False
) -> dict[str, fs.FileInfo]:
    """Return directory entries keyed by relative path, or an empty dict if the directory does not exist."""
    filesystem, fs_path = resolve_filesystem(qualify_path(spark, folder))
    entries = filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    )
    return {entry.path[len(fs_path) + 1 :]: entry for entry in entries}


def encode_file_name(name: str) -> str:
    """Percent-encode a file name derived from data to prevent path traversal and hidden file names."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )


def get_file_metadata(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return (relative path, size, mtime) for a file or each file under a directory. Empty if the path is missing."""
    filesystem, fs_path = resolve_filesystem(qualify_path(spark, path))
    info = filesystem.get_file_info(fs_path)
    entries = (
        list_folder(spark, path, recursive=True)
        if info.type == fs.FileType.Directory
        else {"": info}
    )
    return sorted(
        (name, entry.size, entry.mtime_ns)
        for name, entry in entries.items()
        if entry.is_file
    )


def read_chunks(uri: str) -> Iterator[bytes]:
    """Yield the raw bytes of the file at a qualified URI in chunks."""
    filesystem, fs_path = resolve_filesystem(uri)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        while chunk := stream.read(1 << 20):
            yield chunk


def write_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    tmp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(tmp_path, f"{folder}/{name}")
