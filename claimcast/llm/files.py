"""Files that tasks write to a folder shared by the whole cluster, and read again elsewhere.

Paths are URIs of any store that Arrow's file systems reach (``file://`` for a shared mount). A file appears under its
name only when it is complete, so a repeated or speculative task replaces it by the same bytes and readers never see half
a file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:/") else "file://" + os.path.abspath(uri))


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A binary file to write, moved to ``folder/name`` once the block ends without an error."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, f"{path}/{name}")


@contextmanager
def stored_file(folder: str, name: str) -> Iterator:
    """A stored file opened for reading at any position."""
    store, path = _store(folder)
    with store.open_input_file(f"{path}/{name}") as found:
        yield found


def mapped(folder: str, name: str, kind: np.dtype) -> np.ndarray:
    """A stored flat file as an array: memory-mapped on a mounted folder, read whole from other stores."""
    store, path = _store(folder)
    if store.get_file_info(f"{path}/{name}").size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with store.open_input_file(f"{path}/{name}") as found:
        return np.frombuffer(found.read(), kind)
