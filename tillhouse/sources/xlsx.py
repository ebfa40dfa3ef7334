"""Parse the cells of an XLSX file as strings. This is the only ingestion step that Spark cannot do natively."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Row = list[str | None]

# Built-in date and time number format IDs, and the epochs of the two date systems (ECMA-376).
BUILT_IN_DATE_FORMATS = frozenset(
    (*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59))
)
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_STREAMING_THRESHOLD_BYTES = 4 * 1024**2
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class UnreadableWorkbookError(ValueError):
    """Raised when the content is not a complete, valid XLSX file."""


def read_sheets(content: bytes, sheet_names: Collection[str]) -> dict[str, list[Row]]:
    """Read each requested sheet from row 1 to its last non-empty row. Missing sheets are omitted."""
    try:
        workbook = _Workbook(zipfile.ZipFile(io.BytesIO(content)))
        return {
            name: workbook.rows(member)
            for name, member in workbook.sheet_members.items()
            if name in sheet_names
        }
    except Exception as error:
        # Each decompressor and parser raises its own exception types, and one bad upload must not fail the others.
        raise UnreadableWorkbookError(str(error)) from error


class _Workbook:
    """An open XLSX archive with its shared strings, date styles and date system."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        root = self._xml("xl/workbook.xml")
        self.namespace = root.tag.removesuffix("workbook")
        rels = [rel.attrib for rel in self._xml("xl/_rels/workbook.xml.rels")]
        members = {
            rel["Id"]: posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:]
            for rel in rels
        }
        parts = {posixpath.basename(rel["Type"]): members[rel["Id"]] for rel in rels}
        self.sheet_members = {
            sheet.get("name"): members[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.is_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in root.iterfind("{*}workbookPr")
        )
        shared_strings = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self.shared_texts = [self._text(item) for item in shared_strings]
        self.date_styles = (
            _find_date_styles(self._xml(parts["styles"]))
            if "styles" in parts
            else set()
        )

    def rows(self, member: str) -> list[Row]:
        """Return a sheet's rows, padded with the empty rows and cells that the file omits."""
        rows_by_number: dict[int, Row] = {}
        row_number = 0
        column_index = cache(_column_index)
        decode_value = cache(self._stored_text)
        value_tag = self.namespace + "v"
        inline_tag = self.namespace + "is"
        for element in self._elements(member, "row"):
            row_number = int(element.get("r", row_number + 1))
            values, column = {}, -1
            for cell in element:
                address = cell.get("r")
                column = (
                    column_index(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if raw := cell.findtext(value_tag):
                    value = decode_value(raw, cell.get("t", "n"), cell.get("s", "0"))
                else:
                    value = "".join(
                        self._text(item) for item in cell.findall(inline_tag)
                    )
                if value:
                    values[column] = value
            if row_number > MAX_ROWS or max(values, default=0) >= MAX_COLUMNS:
                raise ValueError(f"Row {row_number} reaches beyond the sheet.")
            if values:
                rows_by_number[row_number] = [
                    values.get(index) for index in range(max(values) + 1)
                ]
        return [
            rows_by_number.get(row_number, [])
            for row_number in range(1, max(rows_by_number, default=0) + 1)
        ]

    def _stored_text(self, raw: str, cell_type: str, style: str) -> str:
        if cell_type == "n":
            return (
                _format_serial_date(raw, self.is_1904)
                if style in self.date_styles
                else _format_number(raw)
            )
        if cell_type == "s":
            return self.shared_texts[int(raw)]
        if cell_type == "b":
            return "TRUE" if raw == "1" else "FALSE"
        return _format_iso_date(raw) if cell_type == "d" else _unescape(raw)

    def _text(self, item: Element) -> str:
        """Return the plain text or concatenated rich text runs of a string item, excluding phonetic hints."""
        runs = (item, *item.findall(self.namespace + "r"))
        return _unescape(
            "".join(run.findtext(self.namespace + "t", "") for run in runs)
        )

    def _xml(self, member: str) -> Element:
        return ElementTree.fromstring(self.archive.read(member))

    def _elements(self, member: str, local_name: str) -> Iterator[Element]:
        """Yield matching elements. Small members are parsed whole for speed; large ones streamed to bound memory."""
        tag = self.namespace + local_name
        if self.archive.getinfo(member).file_size < _STREAMING_THRESHOLD_BYTES:
            yield from self._xml(member).iter(tag)
            return
        with self.archive.open(member) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that have a date or time number format."""
    is_date_format = dict.fromkeys(BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            re.search("[dmyhs]", code, re.IGNORECASE) is not None
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _unescape(text: str) -> str:
    """Decode the ``_x00HH_`` escapes used for control characters, which XML cannot represent."""
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _format_number(raw: str) -> str:
    """Return the shortest plain decimal form. Integers skip float conversion to preserve precision."""
    if raw.lstrip("-").isdigit():
        return str(int(raw))
    return format(Decimal(repr(float(raw) + 0.0)).normalize(), "f")


def _format_iso_date(raw: str) -> str:
    """Format an ISO 8601 cell's wall-clock time like ``_format_serial_date``. Time-only values use the epoch date."""
    iso_datetime = f"{EPOCH_1900.date()}T{raw.lstrip('T')}" if ":" in raw[:4] else raw
    try:
        timestamp = datetime.fromisoformat(iso_datetime).replace(
            tzinfo=None
        ) + timedelta(milliseconds=500)
    except (ValueError, OverflowError):
        return raw
    return timestamp.isoformat(" ", "seconds")


def _format_serial_date(raw: str, is_1904: bool) -> str:
    """Format a serial date as 'yyyy-MM-dd HH:mm:ss', to the nearest second. Out-of-range values stay numeric."""
    days = float(raw)
    if not is_1904 and 0 < days < 60:
        # The 1900 date system incorrectly treats 1900 as a leap year.
        days += 1
    try:
        timestamp = (EPOCH_1904 if is_1904 else EPOCH_1900) + timedelta(
            days=days, milliseconds=500
        )
    except OverflowError:
        return _format_number(raw)
    return timestamp.isoformat(" ", "seconds")
