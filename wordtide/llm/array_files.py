"""Arrow IPC files of ``int64`` arrays, which tasks write to a shared directory and memory-map."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wordtide.llm.batches import counts_to_offsets


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write the arrays atomically via a temporary file, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(uri)
    lists = pa.LargeListArray.from_arrays(
        counts_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
    batch = pa.record_batch({"array": lists})
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(tmp_path, path)


def mmap_arrays(uri: str) -> list[np.ndarray]:
    """Return views of a memory-mapped file. Files on HDFS or object stores cannot be mapped and are read instead."""
    filesystem, path = _resolve_filesystem(uri)
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    with source:
        return [
            row.values.to_numpy()
            for row in pa.ipc.open_file(source).get_batch(0)["array"]
        ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
