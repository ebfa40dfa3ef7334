"""Parse CSV text into records and fields with Spark expressions.

Spark's CSV reader assumes one header for all files and cannot read text stored in a column. Each landing
file has its own header, so the files are parsed here with native expressions that run in the JVM.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import prevent_filter_pushdown

_BYTE_ORDER_MARK = r"\x{FEFF}"
# A quote only opens a quoted section at the start of a field. Possessive quantifiers never backtrack, so
# matching takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z|\A{_BYTE_ORDER_MARK}){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?+(.*)'


def _fields(record: Column) -> Column:
    def unquote(text: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(text, _QUOTED_FIELD, group) for group in (1, 2)
        )
        return F.when(
            text.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def header_positions(header: Column, names: Iterable[str]) -> Column:
    """Return the 1-based position of each name's first occurrence in the header, or 0 if it is missing."""
    return F.transform(
        F.lit(list(names)), lambda name: F.array_position(header, name).cast("int")
    )


def field_at(index: int, null_values: Collection[str] = ()) -> Column:
    """Return the element of ``fields`` at ``positions[index]``; null if empty, missing or in ``null_values``."""
    field_sql = f"get(fields, positions[{index}] - 1)"
    null_literals = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for value in ("", *null_values)
    )
    return F.expr(
        f"CASE WHEN {field_sql} NOT IN ({null_literals}) THEN {field_sql} END"
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the fields of the first record in each file's ``content``.

    ``file_name`` is renamed to ``landing_file`` to avoid colliding with a CSV column of the same name.
    """
    offset_sql = (
        "coalesce(earlier_records, 0)" if "earlier_records" in files.columns else "0"
    )
    return (
        files.selectExpr(
            "file_name AS landing_file",
            "CAST(content AS string) AS content",
            f"{offset_sql} AS earlier",
        )
        .withColumn("header", F.regexp_substr("content", F.lit(_RECORD)))
        .withColumn("header", F.coalesce(_fields(F.col("header")), F.array()))
    )


def split_records(files_with_header: DataFrame) -> DataFrame:
    """Explode files to one row per ``record``, with its ``fields`` and index ``place`` (0 or null for the header)."""
    records = F.posexplode_outer(
        F.regexp_extract_all("content", F.lit(_RECORD), 0)
    ).alias("place", "record")
    exploded = (
        files_with_header.select("*", records)
        .drop("content")
        .filter("place > 0 OR earlier = 0")
    )
    return exploded.withColumn("fields", _fields(F.col("record")))


def parse_records(
    files_with_header: DataFrame,
    columns: Collection[str],
    null_values: Collection[str] = (),
) -> DataFrame:
    """Parse files into one row per record, extracting ``columns`` as strings by header name.

    Missing fields and columns become null. Rows keep their file's other columns and add the raw ``record``,
    its ``field_count`` and its ``record_number``. Record 0 is the header; it is emitted even for an empty
    file, but only for a file's first chunk. Empty lines and a byte order mark are ignored.
    """
    records = split_records(
        files_with_header.withColumn(
            "positions", header_positions(F.col("header"), columns)
        )
    )
    return (
        prevent_filter_pushdown(records)
        .withColumns(
            {
                "record_number": F.expr("coalesce(place, 0) + earlier"),
                "field_count": F.array_size("fields"),
                **{
                    name: field_at(index, null_values)
                    for index, name in enumerate(columns)
                },
            }
        )
        .drop("positions", "place", "earlier", "fields")
    )
