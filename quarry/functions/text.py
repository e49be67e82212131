"""Text analysis expressions.

Tokens are the maximal runs of Unicode letters and digits of the lower-cased
text, numbered from position 0.  Nothing is stemmed and stop words stay.  For
an array value, element ``i`` starts at position ``100 * i``.  Everything here
is a JVM expression (no Python per row) so tokenizing stays inside whole-stage
code generation.
"""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A value split into alternating token and separator pieces, in order.
PIECE_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
ARRAY_POSITION_GAP = 100

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def token_array(col: Column) -> Column:
    """Lower-cased tokens of a string column, in order (null stays null)."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def token_structs(col: Column, dtype: DataType) -> Column:
    """Array of ``struct(pos int, term string)`` for a string or string-array column."""
    if isinstance(dtype, ArrayType):
        per_element = F.transform(
            col,
            lambda e, j: F.transform(
                token_array(e),
                lambda t, i: F.struct((i + j * ARRAY_POSITION_GAP).cast("int").alias("pos"), t.alias("term")),
            ),
        )
        return F.flatten(per_element)
    return F.transform(token_array(col), lambda t, i: F.struct(i.cast("int").alias("pos"), t.alias("term")))


def tokenize(text: str | None) -> list[str]:
    """Tokens of a query parameter, by the same rule as :func:`token_array`."""
    if text is None:
        return []
    return _TOKEN_RE.findall(text.lower())


def distinct_tokens(text: str | None) -> list[str]:
    """Distinct tokens in first-seen order."""
    seen: dict[str, None] = {}
    for t in tokenize(text):
        seen.setdefault(t, None)
    return list(seen)


def trimmed(col: Column) -> Column:
    """The string without white space of any kind at its ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only strings."""
    return col.isNull() | ~col.rlike(r"(?U)\S")
