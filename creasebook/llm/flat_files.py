"""Headerless binary files that tasks write to shared storage and memory-map."""

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(location)


def create(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def memory_map(location: str, dtype: str) -> np.ndarray:
    """Load a file as a read-only array: memory-mapped for local paths, downloaded otherwise."""
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)
