"""Split CSV files that are too large for a single column value into independently parseable chunks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

# Match a line with no unterminated quoted field. A quote only opens a quoted field at the start of the field.
_COMPLETE_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD = re.compile(rf"{_COMPLETE_FIELD}(?:,{_COMPLETE_FIELD})*+")


def split_into_chunks(lines: DataFrame, chunk_chars: int) -> DataFrame:
    """Group (``file_name``, ``line``) rows into CSV chunks. Each file's lines must be in order and in one partition.

    A chunk's ``content`` is the file's header plus about ``chunk_chars`` characters of complete records;
    ``earlier_records`` counts the records in preceding chunks. Whether a line break ends a record depends on all
    preceding quotes, so this step reads each file sequentially.
    """

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["line"].to_pylist())
        )
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            for content, offset in _iter_chunks(
                _iter_records(map(itemgetter(1), file_rows)), chunk_chars
            ):
                yield pa.record_batch(
                    {
                        "file_name": [file_name],
                        "content": [content],
                        "earlier_records": [offset],
                    }
                )

    return lines.mapInArrow(
        chunk_partition, "file_name string, content string, earlier_records bigint"
    )


def _iter_records(lines: Iterable[str]) -> Iterator[str]:
    """Reassemble lines into CSV records, skipping empty lines. Complete records end with a line break."""
    buffer: list[str] = []
    for line in lines:
        candidate = '"' + line if buffer else line
        buffer.append(line)
        if '"' not in candidate or _COMPLETE_RECORD.fullmatch(candidate):
            if buffer not in ([""], ["\r"]):
                yield "\n".join([*buffer, ""])
            buffer = []
    if buffer:
        yield "\n".join(buffer)


def _iter_chunks(records: Iterator[str], chunk_chars: int) -> Iterator[tuple[str, int]]:
    header = next(records, "")
    buffer = []
    size = 0
    offset = 0
    for record in records:
        if size >= chunk_chars:
            yield "".join([header, *buffer]), offset
            buffer, size, offset = [], 0, offset + len(buffer)
        buffer.append(record)
        size += len(record)
    yield "".join([header, *buffer]), offset
