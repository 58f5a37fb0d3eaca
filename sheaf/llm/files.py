"""Files that tasks write to, and read from, a folder that the whole cluster shares."""

from __future__ import annotations

import re
import uuid

from pyarrow.fs import FileSystem


def _located(uri: str) -> tuple[FileSystem, str]:
    if re.match(r"/", uri):
        uri = f"file://{uri}"
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create_file(folder: str, suffix: str):
    """(name, writable stream) of a new file under ``folder``.

    Every attempt of a task gets a name of its own, so a repeated attempt never touches
    what another one wrote; readers go by the names that finished tasks returned.
    """
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    filesystem, path = _located(name)
    filesystem.create_dir(path.rpartition("/")[0], recursive=True)
    return name, filesystem.open_output_stream(path, compression=None)


def open_file(name: str):
    """A readable stream of the bytes of a file."""
    filesystem, path = _located(name)
    return filesystem.open_input_stream(path, compression=None)
