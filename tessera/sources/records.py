"""Length-prefixed, checksummed record files as a Spark data source.

A record frame is: data length (8 bytes, little-endian), masked CRC-32C of those 8 bytes,
the data, masked CRC-32C of the data.  Each write task writes whole shard files under temporary
names, which the finished job renames; each file is one input partition when reading and is
read record by record.  Folders may lie on any file system that Arrow reaches (local, HDFS,
S3, Google Cloud Storage, Azure).
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

# CRC-32C (Castagnoli), reflected polynomial.
_POLY = 0x82F63B78
# Constant added when masking a CRC (rotate right by 15 bits, then add).
_MASK_DELTA = 0xA282EAD8
_BLOCK = 1024  # bytes whose checksum is taken at once


@lru_cache(1)
def _tables() -> np.ndarray:
    """Row k holds the checksum of every byte value followed by k zero bytes."""
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = np.where(first & 1, (first >> 1) ^ np.uint32(_POLY), first >> 1)
    rows = [first]
    while len(rows) < _BLOCK:
        rows.append((rows[-1] >> 8) ^ first[rows[-1] & 0xFF])
    return np.stack(rows)


def crc32c(data: bytes) -> int:
    """Bytes add up by exclusive or, so a block is looked up whole; the state so far joins its first four bytes."""
    tables, state = _tables(), 0xFFFFFFFF
    for start in range(0, len(data), _BLOCK):
        block = np.frombuffer(data, np.uint8, min(_BLOCK, len(data) - start), start).copy()
        head = min(4, len(block))
        block[:head] ^= np.frombuffer(state.to_bytes(4, "little"), np.uint8)[:head]
        found = np.bitwise_xor.reduce(tables[np.arange(len(block))[::-1], block])
        state = int(found) ^ (state >> 8 * head)
    return state ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    c = crc32c(data)
    return (((c >> 15) | (c << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    head = struct.pack("<Q", len(data))
    return head + struct.pack("<I", masked_crc(head)) + data + struct.pack("<I", masked_crc(data))


def _checked(stream: BinaryIO, size: int, data: bytes | None = None) -> bytes:
    """The next ``size`` bytes, or ``data`` if already read, once they match the checksum after them."""
    data = stream.read(size) if data is None else data
    crc = stream.read(4)
    if len(data) < size or len(crc) < 4 or struct.unpack("<I", crc)[0] != masked_crc(data):
        raise ValueError("corrupt or cut record file")
    return data


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """The records of an open file, one at a time."""
    while head := stream.read(8):
        yield _checked(stream, struct.unpack("<Q", _checked(stream, 8, head))[0])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class RecordFiles(DataSource):
    """``format("records")``: write rows ``(shard INT, value BINARY)`` as shard files; read files as ``(file, pos, value)``.

    Options: ``path``; ``compression`` = ``none`` or ``gzip``.
    """

    @classmethod
    def name(cls) -> str:
        return "records"

    def schema(self) -> str:
        return "file string, pos bigint, value binary"

    def writer(self, schema, overwrite: bool) -> "RecordWriter":
        return RecordWriter(self.options)

    def reader(self, schema) -> "RecordReader":
        return RecordReader(self.options)


class _Written(WriterCommitMessage):
    def __init__(self, files: list[tuple[str, str]]):
        self.files = files


class RecordWriter(DataSourceWriter):
    def __init__(self, options):
        self.path = options["path"]
        self.gzip = options.get("compression", "none") == "gzip"

    def write(self, iterator):
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        streams, files = {}, []
        for row in iterator:
            shard = int(row["shard"])
            if shard not in streams:
                final = f"{folder}/part-{shard:05d}.records" + (".gz" if self.gzip else "")
                files.append((f"{final}.{uuid.uuid4().hex}.tmp", final))
                streams[shard] = system.open_output_stream(files[-1][0], compression="gzip" if self.gzip else None)
            streams[shard].write(frame(bytes(row["value"])))
        for stream in streams.values():
            stream.close()
        return _Written(files)

    def commit(self, messages):
        """Give the files of the successful tasks their names."""
        system, _ = open_folder(self.path)
        for message in messages:
            for written, final in message.files:
                system.move(written, final)


class _File(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class RecordReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]

    def partitions(self):
        system, folder = open_folder(self.path)
        found = system.get_file_info(fs.FileSelector(folder))
        return [_File(path) for path in sorted(f.path for f in found) if path.endswith((".records", ".records.gz"))]

    def read(self, partition):
        system, _ = open_folder(self.path)
        with system.open_input_stream(partition.path) as stream:  # the name tells whether it is compressed
            for i, data in enumerate(read_frames(stream)):
                yield (partition.path, i, data)


def register(spark) -> None:
    spark.dataSource.register(RecordFiles)
