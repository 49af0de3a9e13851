"""Executor-side file I/O on storage shared by all executors.

Paths are fully qualified URIs, as returned by ``hyeto.folders.qualify_path``.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so a failed task leaves no partial output."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access: memory-mapped on mounted storage, range reads otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def list_visible_entries(uri: str) -> Iterator[tuple[str, int | None]]:
    """Yield the URI and size of each direct child visible to Spark's readers.

    The size is ``None`` for directories. If ``uri`` is a file, only that file is yielded.
    """
    filesystem, path = _resolve_filesystem(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        yield uri, file_info.size
        return
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        name = entry.base_name
        if not name.startswith(".") and (not name.startswith("_") or "=" in name):
            yield f"{uri}/{name}", entry.size if entry.is_file else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
