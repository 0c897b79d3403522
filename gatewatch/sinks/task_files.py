"""Per-task file output with commit on close.

A task writes its rows to a parquet file with a unique staging name as they come, one
row group at a time, so it holds no more than a row group however many rows it has.
When it ends successfully, the file is moved to the name of its partition. A retried or
speculative attempt of the same partition replaces that file rather than adding a second
one, so each partition's output appears once.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq


def filesystem_of(folder: str):
    """A pyarrow file system and path for a local path, ``file:`` URI or remote URI."""
    from pyarrow import fs

    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    return fs.LocalFileSystem(), path


#: Bytes of rows that a task gathers before it writes them as a row group.
ROW_GROUP_BYTES = 16 << 20


class TaskFileWriter:
    def __init__(self, folder: str, schema: pa.Schema):
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._chunks: list[pa.Table] = []
        self._fs = None

    def open(self, partition_id: int) -> None:
        self._fs, self._base = filesystem_of(self.folder)
        self._partition = partition_id
        self._chunks, self._bytes = [], 0
        self._staging = f"{self._base}/.staging-{partition_id:05d}-{uuid.uuid4().hex}"
        self._sink = self._file = None

    def write(self, table: pa.Table) -> None:
        if table.num_rows:
            self._chunks.append(table.select(self.schema.names).cast(self.schema))
            self._bytes += self._chunks[-1].nbytes
            if self._bytes >= ROW_GROUP_BYTES:
                self._flush()

    def _flush(self) -> None:
        if self._file is None:
            self._fs.create_dir(self._base, recursive=True)
            self._sink = self._fs.open_output_stream(self._staging)
            self._file = pq.ParquetWriter(self._sink, self.schema)
        if self._chunks:
            self._file.write_table(pa.concat_tables(self._chunks))
        self._chunks, self._bytes = [], 0

    def close(self, commit: bool = True) -> None:
        if self._fs is None:
            return
        if commit:
            self._flush()
        if self._file is not None:
            self._file.close()
            self._sink.close()
            if commit:
                self._fs.move(self._staging, f"{self._base}/part-{self._partition:05d}.parquet")
            else:
                self._fs.delete_file(self._staging)
        self._chunks = []
        self._fs = None
