"""Binary files in the shared folder, opened by tasks.

Spark has no writer for binary formats of one's own. Tasks therefore open their files
through Arrow's file systems, which reach local, HDFS and object stores by URI.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str) -> tuple[pa.NativeFile, str]:
    """A new file under a name of its own, so a repeated task never touches another attempt's file.

    Only files named in a job's stored result count; those of lost attempts are never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _locate(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(path, compression=None), uri


def open_for_ranges(uri: str) -> pa.NativeFile:
    store, path = _locate(uri)
    return store.open_input_file(path)
