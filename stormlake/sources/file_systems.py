"""File system access from Python tasks, for the few operations Spark's readers and writers do not support."""

import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

import pyarrow.fs

# Maps Spark URI schemes to their Arrow equivalents, for the file systems Arrow supports.
_ARROW_SCHEMES = {
    "file": "file",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "hdfs": "hdfs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def is_supported_uri(uri: str) -> bool:
    """Return whether ``connect`` supports the URI's scheme."""
    return urlparse(uri).scheme in _ARROW_SCHEMES


def connect(uri: str, anonymous: bool = False) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to a file system and a path within it. ``anonymous`` applies only to S3."""
    scheme, colon, rest = uri.partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}{colon}{rest}"
    if uri.startswith("s3://") and anonymous:
        root = uri.removeprefix("s3://").rstrip("/")
        region = pyarrow.fs.resolve_s3_region(root.partition("/")[0])
        return pyarrow.fs.S3FileSystem(anonymous=True, region=region), root
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system, root.rstrip("/")


def write_atomically(
    file_system: pyarrow.fs.FileSystem, folder: str, name: str, pieces: Iterable[bytes]
) -> None:
    """Stream chunks to a temporary file and rename it once complete, so task retries are safe."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in pieces:
            stream.write(chunk)
    file_system.move(temp_path, f"{folder}/{name}")
