"""Write CSV files with fixed names to a plain folder, for external readers and later loads.

Spark first stages all files in a hidden subfolder. Each is then renamed to ``<stem>-<number>.csv``, overwriting any
existing file. Published files are never deleted: if an earlier run wrote more files for a stem, the extra ones
are overwritten with header-only files. A stem with no rows gets one header-only file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.catalog import CSV_OPTIONS
from tillhouse.storage.files import Folder

_RECORDS_PER_FILE = 100_000


@dataclass(frozen=True)
class PendingFiles:
    """Staged files under ``location`` to publish with the name prefix ``stem``, and their common columns."""

    stem: str
    location: str
    columns: Sequence[str]


def write_uniform(
    df: DataFrame, stem: Column, stems: Iterable[str], staging_path: str
) -> list[PendingFiles]:
    """Write CSV files with a common header, partitioned by ``stem``, whose values must be in ``stems``."""
    writer = df.withColumn("stem", stem).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.partitionBy("stem").csv(staging_path)
    return [
        PendingFiles(name, f"{staging_path}/stem={name}", df.columns) for name in stems
    ]


def write_ragged(
    df: DataFrame, columns: Sequence[str], stem: str, staging_path: str
) -> list[PendingFiles]:
    """Write ``columns`` plus the extra columns in ``further_names`` and ``further_values``, partitioned by header.

    Rows are sorted by the first two columns. Rows with the same header and first column value go to the same file.
    """
    header = _to_csv_line(F.concat(F.lit(list(columns)), "further_names"))
    record = _to_csv_line(
        F.concat(
            F.array(*(F.col(name).cast("string") for name in columns)), "further_values"
        )
    )
    bucket = F.pmod(F.hash(columns[0]), F.lit(df.count() // _RECORDS_PER_FILE + 1))
    records_df = df.select(
        F.concat_ws("-", F.md5(header), bucket).alias("file"),
        F.struct(*columns[:2]).alias("place"),
        header.alias("header"),
        record.alias("line"),
    )
    headers_df = records_df.selectExpr("file", "header AS line").distinct()
    lines_df = headers_df.unionByName(
        records_df.drop("header"), allowMissingColumns=True
    )
    sorted_df = lines_df.repartition("file").sortWithinPartitions(
        "file", F.asc_nulls_first("place")
    )
    sorted_df.select("file", "line").write.partitionBy("file").text(staging_path)
    return [PendingFiles(stem, staging_path, columns)]


def publish_files(folder: Folder, pending: Iterable[PendingFiles]) -> None:
    """Move staged files to their final names in ``folder``, leaving files of other stems and writers untouched."""
    existing_names = folder.names()
    for files in pending:
        staged = {
            f"{files.stem}-{index:05d}.csv": path
            for index, path in enumerate(folder.files(files.location))
        }
        for name, path in staged.items():
            folder.put_file(name, path)
        for name in {*existing_names, f"{files.stem}-00000.csv"}:
            if name not in staged and re.fullmatch(
                rf"{re.escape(files.stem)}-\d{{5,}}\.csv", name
            ):
                folder.put_text(name, ",".join(files.columns) + "\n")


def _to_csv_line(fields: Column) -> Column:
    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")
