"""A streaming source for log files that are still being written.

Spark's file source reads a file once, when it first sees it.  This one keeps a
byte position for each file, so lines added later are read too.  A line belongs
to the stretch of bytes that holds its newline: an unfinished last line waits,
and cutting a file anywhere, even inside a character, neither loses nor repeats
a line.  Long stretches are cut into parts that tasks read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from .stores import open_store

SOURCE_NAME = "growing_log"
# Bytes that one task reads, and that it holds at a time besides one line.
PART_BYTES = 64 * 1024 * 1024
READ_BYTES = 1024 * 1024


@dataclass
class Part(InputPartition):
    file_name: str
    start: int
    end: int


def line_begin(source: pa.NativeFile, at: int) -> int:
    """Where the line that byte ``at`` belongs to begins."""
    while at > 0:
        size = min(at, READ_BYTES)
        source.seek(at - size)
        newline = source.read(size).rfind(b"\n")
        if newline >= 0:
            return at - size + newline + 1
        at -= size
    return 0


def finished_lines(source: pa.NativeFile, start: int, end: int) -> Iterator[list[bytes]]:
    """The lines whose newline lies in bytes ``start`` to ``end``, without it, some at a time."""
    at = line_begin(source, start)
    source.seek(at)
    open_line: list[bytes] = []
    while at < end:
        block = source.read(min(READ_BYTES, end - at))
        if not block:
            raise EOFError(f"the file ends at byte {at}, before byte {end} that it had earlier")
        at += len(block)
        first, *rest = block.split(b"\n")
        open_line.append(first)
        if rest:
            yield [b"".join(open_line), *rest[:-1]]
            open_line = [rest[-1]]


class GrowingLogReader(DataSourceStreamReader):
    def __init__(self, folder: str, part_bytes: int):
        self.folder = folder
        self.part_bytes = part_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, base = open_store(self.folder)
        found = store.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        skip = len(base.rstrip("/")) + 1
        return {f.path[skip:]: f.size for f in sorted(found, key=lambda f: f.path) if f.type == fs.FileType.File and f.size}

    def partitions(self, start: dict, end: dict) -> list[Part]:
        parts = []
        for name, size in end.items():
            seen = start.get(name, 0)
            if size < seen:
                raise ValueError(f"{name} has {size} bytes, but {seen} were read earlier: a log may only grow")
            parts += [Part(name, at, min(at + self.part_bytes, size)) for at in range(seen, size, self.part_bytes)]
        return parts

    def read(self, part: Part) -> Iterator[pa.RecordBatch]:
        store, base = open_store(self.folder)
        line = 0
        with store.open_input_file(f"{base.rstrip('/')}/{part.file_name}") as source:
            for lines in finished_lines(source, part.start, part.end):
                values = [value.decode("utf-8", "replace") for value in lines]
                numbers = pa.array(range(line, line + len(lines)), pa.int64())
                line += len(lines)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.file_name] * len(lines), pa.string()),
                        pa.array([part.start] * len(lines), pa.int64()),
                        numbers,
                        pa.array(values, pa.string()),
                    ],
                    ["file_name", "part", "line", "value"],
                )


class GrowingLog(DataSource):
    """Lines of all files under ``path``: file_name, part (first byte), line (place in the part), value."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "file_name string, part bigint, line bigint, value string"

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader(self.options["path"], int(self.options.get("partBytes", PART_BYTES)))


def read_growing_log(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES):
    """A stream of the finished lines in the growing files under ``folder``."""
    spark.dataSource.register(GrowingLog)
    return spark.readStream.format(SOURCE_NAME).option("partBytes", part_bytes).load(folder)
