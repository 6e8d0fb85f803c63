"""Shared storage access from Python tasks."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI (mounted directory, HDFS, S3 or GCS) to an Arrow filesystem and path."""
    scheme, separator, path = location.partition(":")
    if not separator or "/" in scheme:
        return LocalFileSystem(), location
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
