"""Parsing expressions for raw text lines. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex note: `\z` anchors at the very end; `$` would also match before a final line terminator.
# Suffixes of segmented corpus files; one of them, at the very end, is removed
# to name the document.
SEGMENTED_SUFFIXES = (".txt.segmented", ".TXT.segmented")

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters Java's String.trim removes: every code point up to U+0020.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(c: Column | str) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def java_trim(c: Column | str) -> Column:
    """Trim characters up to U+0020 at both ends, as Java's ``String.trim``."""
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def finite_decimal(c: Column | str) -> Column:
    """The double value of a decimal text, or null when it is not a finite decimal."""
    c = _col(c)
    value = c.try_cast("double")
    ok = c.rlike(DECIMAL_PATTERN) & (F.abs(value) <= F.lit(_MAX_DOUBLE))
    return F.when(ok, value)


def doc_name(file_name: Column | str) -> Column:
    """Document name: the file name less one literal segmented suffix at its end."""
    c = _col(file_name)
    cond = c.endswith(SEGMENTED_SUFFIXES[0]) | c.endswith(SEGMENTED_SUFFIXES[1])
    n = len(SEGMENTED_SUFFIXES[0])
    return F.when(cond, c.substr(F.lit(1), F.length(c) - n)).otherwise(c)
