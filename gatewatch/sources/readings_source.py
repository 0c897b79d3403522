"""A partitioned custom source of typed readings stored as parquet files.

Registered as the data source ``stored_readings``. The batch reader plans one
input partition per file and reads it with Arrow inside the task, in record
batches. The stream reader's offset names the files consumed, so a restarted query
reads exactly the others, in whatever order of names they arrive; stopping the query
simply stops planning.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)
from pyspark.sql.types import StructType

from gatewatch.sinks.task_files import filesystem_of
from gatewatch.tables import READING_SCHEMA

SOURCE_NAME = "stored_readings"


def _list_files(path: str, pattern: str) -> list[str]:
    """Files directly in ``path`` whose names match ``pattern``, in sorted order (or ``path`` itself).

    A folder whose name matches is a table of several files, and counts as its parquet files.
    """
    import fnmatch

    from pyarrow import fs

    filesystem, base = filesystem_of(path)
    info = filesystem.get_file_info(base)
    if info.type == fs.FileType.File:
        return [path]
    entries = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    prefix = path.rstrip("/")
    found = []
    for entry in sorted((e for e in entries if fnmatch.fnmatch(e.base_name, pattern)), key=lambda e: e.base_name):
        if entry.type == fs.FileType.File:
            found.append(f"{prefix}/{entry.base_name}")
        elif entry.type == fs.FileType.Directory:
            found += _list_files(f"{prefix}/{entry.base_name}", "[!._]*.parquet")
    return found


class FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def _read_file(path: str, schema: StructType) -> Iterator:
    """Arrow record batches of one file, cast to the source's schema."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(schema)
    filesystem, local = filesystem_of(path)
    handle = pq.ParquetFile(filesystem.open_input_file(local))
    for batch in handle.iter_batches(batch_size=65536, columns=target.names):
        yield from pa.Table.from_batches([batch]).cast(target).to_batches()


class StoredReadingsReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.pattern = options.get("pattern", "*.parquet")
        self.schema = schema

    def partitions(self):
        return [FilePartition(p) for p in _list_files(self.path, self.pattern)]

    def read(self, partition: FilePartition):
        yield from _read_file(partition.path, self.schema)


class StoredReadingsStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.pattern = options.get("pattern", "*.parquet")
        self.schema = schema

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": _list_files(self.path, self.pattern)}

    def partitions(self, start: dict, end: dict):
        read = set(start["files"])
        return [FilePartition(p) for p in end["files"] if p not in read]

    def read(self, partition: FilePartition):
        yield from _read_file(partition.path, self.schema)

    def commit(self, end: dict) -> None:
        pass

    def stop(self) -> None:
        pass


class StoredReadings(DataSource):
    """Options: ``path`` (a file or a folder of files) and ``pattern`` (file name glob)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return READING_SCHEMA

    def reader(self, schema: StructType):
        return StoredReadingsReader(self.options, schema)

    def streamReader(self, schema: StructType):
        return StoredReadingsStreamReader(self.options, schema)


def register(spark) -> None:
    """Make the source known to a session.

    The process that plans a stream is started by Spark itself and may not find this package, so the source carries its code.
    """
    from pyspark import cloudpickle

    import gatewatch

    cloudpickle.register_pickle_by_value(gatewatch)
    try:
        spark.dataSource.register(StoredReadings)
    finally:
        cloudpickle.unregister_pickle_by_value(gatewatch)
