"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blank characters that separate words and surround lines: space, tab, line
# feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[\x20\x09-\x0D]"


def column(df: DataFrame, name: str) -> Column:
    """A column of ``df`` by its literal name, dots included."""
    return df[f"`{name}`"]


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that an operator's own columns cannot clash with them."""
    return F.struct(*[column(df, c).alias(c) for c in df.columns])


def unpacked(df: DataFrame, row: str, **changed: Column) -> DataFrame:
    """The columns packed in ``row``, then ``changed``; a changed column replaces one of the same name in place."""
    fields = df.schema[row].dataType.names
    kept = [changed.pop(c).alias(c) if c in changed else F.col(row).getField(c).alias(c) for c in fields]
    return df.select(*kept, *[v.alias(k) for k, v in changed.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_key(line: Column) -> Column:
    """What makes two lines the same: no blanks at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def without_lines(body: Column, lost: Column) -> Column:
    """``body`` without the lines at the positions ``lost``, in time linear in the number of lines."""
    return let(F.split(body, "\n"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost), lambda at: F.get(lines, at)), "\n"))
