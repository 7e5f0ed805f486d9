"""Several numpy arrays in one file of the shared folder, memory-mapped by readers."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def write_arrays(path: str, arrays: Sequence[np.ndarray]) -> None:
    """Write ``arrays`` one after the other; those with wider elements come first."""
    store, file = fs.FileSystem.from_uri(path)
    store.create_dir(file.rpartition("/")[0], recursive=True)
    with store.open_output_stream(file, compression=None) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data if len(array) else b"")


def open_arrays(path: str, kinds: Sequence[str], lengths: Sequence[int]) -> list[np.ndarray]:
    """The arrays of ``path``: mapped if the folder is mounted here, else read from its store."""
    url = urlparse(path)
    if not sum(lengths):
        return [np.empty(0, kind) for kind in kinds]
    if url.scheme in ("", "file"):
        data = np.asarray(np.memmap(url.path, np.uint8, "r"))
    else:
        store, file = fs.FileSystem.from_uri(path)
        with store.open_input_file(file) as source:
            data = np.frombuffer(source.read(), np.uint8)
    arrays, start = [], 0
    for kind, length in zip(kinds, lengths):
        end = start + length * np.dtype(kind).itemsize
        arrays.append(data[start:end].view(kind))
        start = end
    return arrays
