"""Read and write binary files directly from tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names and reports them in its output rows. Spark keeps the rows of only one
attempt, so orphaned files from a lost executor are never referenced or read.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a uniquely named file under the ``folder`` URI and yield its name and output stream."""
    filesystem, path = _resolve(folder)
    filesystem.create_dir(path)
    name = uuid.uuid4().hex + suffix
    with filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield name, stream


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. The schemes are the same except for S3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
