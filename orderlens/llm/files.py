"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))


@contextmanager
def new_file(folder: str, ending: str) -> Iterator[tuple[str, BinaryIO]]:
    """The name of a new file in ``folder`` and a stream to write it.

    Every attempt of a task writes a file of its own. Only files that a
    finished task has named in its rows count, so a lost executor or a second
    attempt leaves at most a file that nothing refers to.
    """
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield name, out


def open_file(folder: str, name: str) -> BinaryIO:
    """A stream of the file, which can seek and reads a megabyte ahead."""
    system, path = _open(folder)
    return io.BufferedReader(system.open_input_file(f"{path}/{name}"), 1 << 20)
