"""String cleaning and hashing for identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, md5

from parcelshift.functions.columns import Expression, as_column

# Space, tab and line break characters, escaped for Spark SQL.
_PADDING = (" ", r"\t", r"\n", r"\r")


def trim_whitespace(column: str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks.

    Trimming a set of characters is slow and most values are clean, so only padded values are trimmed.
    """
    return expr(
        f"if({_is_padded_sql(column)}, btrim({column}, '{''.join(_PADDING)}'), {column})"
    )


def is_padded(column: str) -> Column:
    """Check whether a string starts or ends with a space, tab or line break."""
    return expr(_is_padded_sql(column))


def _is_padded_sql(column: str) -> str:
    return " OR ".join(
        f"{func}({column}, '{char}')"
        for func in ("startswith", "endswith")
        for char in _PADDING
    )


def fingerprint(key: Expression, seed: int = 0) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, for a pseudorandom key order that other systems can reproduce."""
    return md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
