"""Rules for casting spreadsheet cell text to a date, timestamp, integer or decimal.

Each cell type has two expressions: ``malformed`` flags text that cannot be cast, and ``value`` casts a
valid cell. They are separate because jobs filter on the first and then project the second, and neither
should repeat the other's work. Neither raises on any input, regardless of the session's ANSI mode.

Casting is the most expensive step in most jobs. Spark's codegen puts all of it into one method, which the
JVM only JIT-compiles below 8,000 bytes, so the rules are kept short. A test enforces that limit.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date, time and number formats. The casts check that a value is valid and in range.
_DATE_START = r"^\d\d\d\d-\d\d-\d\d"
_DATE_TIME = _DATE_START + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6}+)?+)?+)?+ *+\z"
_NO_YEAR_ZERO = "^(?!0000)"
_INTEGER = r"^ *+[+-]?+\d++ *+\z"
_MANTISSA = r"(?:\d++[.,]?+\d*+|[.,]\d++)"
# An exponent of four or more digits would stall a cast. Such a number either overflows or is parsed as zero.
_NUMBER = rf"^ *+[+-]?+{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})? *+\z"
_ZERO_BY_EXPONENT = rf"(?=[0.,]++[eE]|.*[eE]-0*+\d{{4}}){_MANTISSA}[eE][+-]?\d++"
# Values known to be valid without a try_cast: a plain number that cannot overflow, a zero, or a blank.
_KNOWN_VALID_AMOUNT = (
    rf"^ *+(?:[+-]?+(?:\d{{1,9}}+(?:[.,]\d*+)?+|{_ZERO_BY_EXPONENT}))? *+\z"
)
# Fast path: most hours, quantities and guest counts take one of a few values, and a set lookup is faster than a regex.
_IS_UNCOMMON_VALUE = f"$cell NOT IN {(*map(str, range(24)), '1.0', '2.0', '3.0')}"


@dataclass(frozen=True)
class CellType:
    """Casting and validation rules for a cell, defined as two SQL templates with a ``$cell`` placeholder."""

    label: str
    value_sql: str
    malformed_sql: str

    def value(self, column: str) -> Column:
        """Cast the cell, assuming it is not malformed."""
        return F.expr(_bind(self.value_sql, column))

    def malformed(self, column: str) -> Column:
        """Return a non-null flag that is true if the cell's text cannot be cast."""
        return any_malformed({column: self})

    def value_or_null(self, column: str) -> Column:
        """Cast the cell, returning null if it is malformed."""
        return F.when(~self.malformed(column), self.value(column))


def _bind(template: str, column: str) -> str:
    return template.replace("$cell", f"`{column}`")


def _temporal_type(label: str, sql_type: str) -> CellType:
    """Build a date or timestamp type. Text with a date prefix must be a valid datetime; other text becomes null."""
    is_valid_sql = f"$cell RLIKE r'{_NO_YEAR_ZERO}{_DATE_TIME}' AND try_cast($cell AS timestamp_ntz) IS NOT NULL"
    return CellType(
        label,
        value_sql=f"if($cell RLIKE r'{_NO_YEAR_ZERO}{_DATE_START}', try_cast($cell AS {sql_type}), NULL)",
        malformed_sql=f"NOT ({is_valid_sql}) AND $cell RLIKE r'{_DATE_START}'",
    )


def _integer_type(sql_type: str) -> CellType:
    """Build an integer type. Blanks become null; other text must be an optionally signed integer within range."""
    value_sql = f"if($cell RLIKE r'{_INTEGER}', try_cast($cell AS {sql_type}), NULL)"
    return CellType(
        "integer",
        value_sql,
        f"{_IS_UNCOMMON_VALUE} AND {value_sql} IS NULL AND trim($cell) <> ''",
    )


def _decimal_type(sql_type: str, blank_is_zero: bool) -> CellType:
    """Build a decimal type that accepts a decimal point or comma and rounds half away from zero to its scale."""
    cast_sql = f"if($cell RLIKE r'{_NUMBER}', try_cast(replace($cell, ',', '.') AS {sql_type}), NULL)"
    value_sql = f"coalesce({cast_sql}, CAST(0 AS {sql_type}))"
    return CellType(
        "decimal",
        value_sql=(
            value_sql if blank_is_zero else f"if(trim($cell) <> '', {value_sql}, NULL)"
        ),
        malformed_sql=f"{_IS_UNCOMMON_VALUE} AND $cell NOT RLIKE r'{_KNOWN_VALID_AMOUNT}' AND {cast_sql} IS NULL",
    )


DATE = _temporal_type("date", "date")
TIMESTAMP = _temporal_type("timestamp", "timestamp_ntz")
INT = _integer_type("int")
BIGINT = _integer_type("bigint")
AMOUNT_OR_ZERO = _decimal_type("decimal(14,4)", blank_is_zero=True)
AMOUNT_OR_NULL = _decimal_type("decimal(14,4)", blank_is_zero=False)
EXACT_AMOUNT = _decimal_type("decimal(28,18)", blank_is_zero=True)
NAME = CellType("text", value_sql="coalesce(trim($cell), '')", malformed_sql="false")


def cast_cells(cell_types: Mapping[str, CellType]) -> dict[str, Column]:
    """Return the cast expression for each column, for use with ``withColumns``."""
    return {column: cell_type.value(column) for column, cell_type in cell_types.items()}


def any_malformed(cell_types: Mapping[str, CellType]) -> Column:
    """Return whether a row has at least one malformed cell. Null cells are never malformed."""
    predicate = " OR ".join(
        f"({_bind(cell_type.malformed_sql, column)})"
        for column, cell_type in cell_types.items()
    )
    return F.expr(f"({predicate}) IS TRUE")


def malformed_cells(cell_types: Mapping[str, CellType]) -> Column:
    """Return a row's malformed cells as an array of (column_name, raw_value, expected_type) structs."""
    errors = [
        F.when(
            cell_type.malformed(column),
            F.expr(
                f"struct('{column}' AS column_name, `{column}` AS raw_value, '{cell_type.label}' AS expected_type)"
            ),
        )
        for column, cell_type in cell_types.items()
    ]
    return F.array_compact(F.array(*errors))
