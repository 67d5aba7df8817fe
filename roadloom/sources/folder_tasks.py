"""Executor-side functions for ``TextFolders``. They use Arrow's file system API and are pickled by value."""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A folder's single data file is renamed to this once it is complete. Spark's own writers use _SUCCESS instead.
_COMPLETE_FILE = "part-complete.txt"
_COMPLETION_MARKERS = (_COMPLETE_FILE, "_SUCCESS")

_Batches = Iterable[pa.RecordBatch]


def list_folders(root_uri: str, batches: _Batches) -> Iterator[pa.RecordBatch]:
    """List the name of each non-hidden ``folder`` under the root."""
    fs, root = _resolve(root_uri)
    for _ in batches:
        yield pa.record_batch(
            {"folder": pa.array(_list_visible_files(fs, root), pa.string())}
        )


def check_folders(root_uri: str, batches: _Batches) -> Iterator[pa.RecordBatch]:
    """Add an ``is_finished`` column indicating whether each ``folder`` has a completion marker."""
    fs, root = _resolve(root_uri)
    for batch in batches:
        is_finished = [
            _is_finished(fs, f"{root}/{name}") for name in batch["folder"].to_pylist()
        ]
        yield batch.append_column("is_finished", pa.array(is_finished, pa.bool_()))


def write_folders(root_uri: str, batches: _Batches) -> Iterator[pa.RecordBatch]:
    """Write and commit each unfinished folder's ``text``, then yield its name. Rows must be sorted by ``folder``."""
    fs, root = _resolve(root_uri)
    for name, chunks in groupby(_iter_folder_chunks(batches), itemgetter(0)):
        folder = f"{root}/{name}"
        attempt_id = uuid.uuid4().hex
        if _is_finished(fs, folder):
            continue
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/_draft-{attempt_id}", compression=None
        ) as stream:
            for _, text in chunks:
                stream.write(text)
        for stale_file in set(_list_visible_files(fs, folder)) - {_COMPLETE_FILE}:
            fs.move(
                f"{folder}/{stale_file}",
                f"{folder}/_unfinished-{attempt_id}-{stale_file}",
            )
        fs.move(f"{folder}/_draft-{attempt_id}", f"{folder}/{_COMPLETE_FILE}")
        yield pa.record_batch({"folder": [name]})


def _iter_folder_chunks(batches: _Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(folder, text)`` for each folder in each batch, concatenating the lines without a Python loop."""
    for batch in batches:
        runs = pc.run_end_encode(batch["folder"])
        for name, offsets in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield name, pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]), ""
            )[0].as_buffer()


def _is_finished(fs: FileSystem, folder: str) -> bool:
    return any(
        marker.type == FileType.File
        for marker in fs.get_file_info(
            [f"{folder}/{name}" for name in _COMPLETION_MARKERS]
        )
    )


def _list_visible_files(fs: FileSystem, folder: str) -> list[str]:
    entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
    return [
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith(("_", "."))
    ]


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Only the S3 schemes differ between the two."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
