"""Numpy arrays in the shared work folder, memory-mapped by the tasks that read them.

A folder on a mounted file system is mapped in place, so tasks on one machine
share its pages.  Arrays in any other store that pyarrow can open are copied to
an unnamed temporary file first, which is gone when the task lets go of it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.fs as pafs


def _local(uri: str) -> str | None:
    parts = urlparse(uri)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def save_array(folder: str, array: np.ndarray) -> str:
    """Write an array under a new name, so a repeated task never meets an earlier one's file."""
    name = f"{folder}/{uuid.uuid4().hex}.npy"
    if (path := _local(name)) is not None:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        np.save(path, array)
        return name
    store, path = pafs.FileSystem.from_uri(name)
    store.create_dir(os.path.dirname(path), recursive=True)
    with store.open_output_stream(path) as out:
        np.save(out, array)
    return name


def map_array(name: str) -> np.ndarray:
    """The array in a file, mapped into memory and read-only."""
    if (path := _local(name)) is not None:
        return np.load(path, mmap_mode="r")
    store, path = pafs.FileSystem.from_uri(name)
    with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.seek(0)
        version = np.lib.format.read_magic(copy)
        read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        shape, _, kind = read(copy)
        return np.memmap(copy, kind, "r", copy.tell(), shape) if shape[0] else np.zeros(0, kind)


__all__ = ["map_array", "save_array"]
