"""Task-side I/O for token store files. All numbers are little-endian.

``shard-N.bin`` contains only token ids, so a trainer can memory-map it directly.

``index-N.mph`` contains the 64-bit byte size of a minimal perfect hash function, followed by the
serialized function and one ``SLOT_DTYPE`` record per key.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from txnlake.llm.arrays import lengths_to_offsets, find_runs
from txnlake.llm.perfect_hash import PerfectHash, fingerprints

# Offset and length are measured in tokens.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4"), ("shard", "<i4")]
)

_SIZE_BYTES = 8


class TokenFiles:
    """Reads and writes shards and index partitions under ``uri``, with ids of dtype ``id_type``."""

    def __init__(self, uri: str, id_type: str) -> None:
        # Hadoop and Arrow use different URI schemes for S3.
        self.uri = uri.replace("s3a://", "s3://", 1)
        self.id_type = np.dtype(id_type)

    def create_shard(self, shard: int):
        """Return a context manager that yields the output stream for a shard's token ids."""
        return self._create(_shard_name(shard))

    def read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate token ranges from a shard, merging adjacent ranges into one read."""
        starts, bounds = (
            self.id_type.itemsize * n for n in (offsets, lengths_to_offsets(lengths))
        )
        with self._open(_shard_name(shard)) as file:
            buffers = [
                file.read_at(bounds[first + count] - bounds[first], starts[first])
                for first, count in zip(*find_runs(starts - bounds[:-1]))
            ]
        if sum(map(len, buffers)) != bounds[-1]:
            raise OSError(
                f"{_shard_name(shard)} in {self.uri} is shorter than its index says"
            )
        return np.frombuffer(b"".join(buffers), self.id_type)

    def write_index(self, partition_id: int, entries: pa.Table) -> None:
        """Write an index partition from ``doc_id``, ``shard``, ``offset`` and ``length`` rows."""
        keys = entries["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        indices = perfect_hash.slots(keys)
        slots = np.empty(len(keys), SLOT_DTYPE)
        slots["fingerprint"][indices] = fingerprints(keys)
        for field in ("shard", "offset", "length"):
            slots[field][indices] = entries[field].to_numpy()
        header = perfect_hash.to_bytes()
        with self._create(_index_name(partition_id)) as stream:
            stream.write(
                len(header).to_bytes(_SIZE_BYTES, "little") + header + slots.tobytes()
            )

    def find(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in an index partition and return the matching keys and their slots."""
        with self._open(_index_name(partition_id)) as file:
            header_size = int.from_bytes(file.read(_SIZE_BYTES), "little")
            indices = PerfectHash.from_bytes(file.read(header_size)).slots(keys)
            keys, indices = keys[indices >= 0], indices[indices >= 0]
            if not len(keys):
                return keys, np.empty(0, SLOT_DTYPE)
            first, count = indices.min(), np.ptp(indices) + 1
            buffer = file.read_at(
                count * SLOT_DTYPE.itemsize,
                _SIZE_BYTES + header_size + first * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(buffer, SLOT_DTYPE)[indices - first]
        is_match = slots["fingerprint"] == fingerprints(keys)
        return keys[is_match], slots[is_match]

    def _open(self, name: str) -> pa.NativeFile:
        fs, folder = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{folder}/{name}")

    @contextmanager
    def _create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it on success. All task attempts write the same data."""
        fs, folder = FileSystem.from_uri(self.uri)
        temp_path = f"{folder}/.{name}.{uuid4().hex}"
        try:
            with fs.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            fs.move(temp_path, f"{folder}/{name}")
        except BaseException:
            with suppress(OSError):
                fs.delete_file(temp_path)
            raise


def get_index_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the index partition id for each key."""
    return (fingerprints(keys) % np.uint64(num_partitions)).astype(np.int32)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:06d}.mph"
