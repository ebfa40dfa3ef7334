"""Deterministic keys hashed from natural key columns, so assigning them needs no lookup or sequence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_DIGITS = 16


def hashed_key(prefix: str, *exprs: str) -> Column:
    """Return ``prefix`` followed by the truncated MD5 hash of the SQL expressions ``exprs`` joined with '|'.

    Null values are skipped along with their separator; empty strings are not.
    """
    string_casts = ", ".join(f"CAST({expr} AS string)" for expr in exprs)
    return F.expr(
        f"concat('{prefix}', left(md5(concat_ws('|', {string_casts})), {HASH_DIGITS}))"
    )


def pack_key(key: str) -> Column:
    """Convert a hashed key's hex digits to binary. Hex compresses poorly in a shuffle, and binary is half the size."""
    return F.expr(f"unhex(right({key}, {HASH_DIGITS}))")


def unpack_key(prefix: str, packed_key: str) -> Column:
    """Restore a hashed key from the binary form produced by ``pack_key``."""
    return F.expr(
        f"concat('{prefix}', translate(hex({packed_key}), 'ABCDEF', 'abcdef'))"
    )


def receipt_natural_key(
    receipt_number: str = "receipt_number", opened_at: str = "opened_at"
) -> Column:
    """Build a receipt's natural key. It excludes the accounting date so a receipt spanning two dates has one key."""
    return hashed_key(
        "rnk_",
        "source_year",
        receipt_number,
        f"coalesce(CAST({opened_at} AS string), '')",
    )


def receipt_id() -> Column:
    """Derive the receipt ID used in the fact tables from ``receipt_nk``."""
    return F.expr("replace(receipt_nk, 'rnk_', 'receipt_')")


def receipt_line_id() -> Column:
    """Build a receipt line's key from its source sheet, row number, receipt number and dish name."""
    return hashed_key(
        "rl_", "source_sheet", "source_row_number", "receipt_number", "dish_name"
    )


def extract_restaurant(path_column: str) -> Column:
    """Extract the restaurant (the text before the first '/') from a sheet or file name."""
    return F.substring_index(path_column, "/", 1)
