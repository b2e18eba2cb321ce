"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's blank markers: exactly the empty string and exactly one space.
BLANK_MARKERS = ["", " "]
# Non-finish codes as delivered: two capitals and one trailing space.
NON_FINISH_CODES = ["BS ", "DQ ", "FL ", "NP ", "PU ", "UN ", "UR ", "WC "]
# A margin of 999 means the margin is unknown.
UNKNOWN_MARGIN = 999.0
# A wide-off-rail distance of -9 means the distance was not measured.
WIDE_OFF_RAIL_SENTINEL = -9
# A decimal number after trimming spaces: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Two final word characters (letters, digits, underscore) after whitespace.
CLASS_SUFFIX_PATTERN = r"(?U)\s([\p{L}\p{Nd}_]{2})\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Null for exactly '' or ' '; every other value, padding included, is kept."""
    c = col(c)
    return F.when(~c.isin(*BLANK_MARKERS) | c.isNull(), c)


def null_if_equal(c: str | Column, value) -> Column:
    c = col(c)
    return F.when(c != F.lit(value), c).when(c.isNull(), c)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def known_margin(c: str | Column = "BeatenMargin") -> Column:
    """The margin with the unknown marker read as null."""
    return null_if_equal(c, UNKNOWN_MARGIN)


def known_number(c: str | Column) -> Column:
    """A floating value with NaN read as null."""
    return nan_to_null(c)


def parse_number(c: str | Column) -> Column:
    """Read text as a double when it is a plain decimal after trimming spaces."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def race_date(ts: str | Column = "RaceStartTime") -> Column:
    """Calendar date of a zone-free timestamp, without any zone shift."""
    return F.to_date(col(ts))


def time_of_day(ts: str | Column = "RaceStartTime") -> Column:
    """Hour and minute as text, read without any zone shift."""
    two = lambda part: F.lpad(part(col(ts)).cast("string"), 2, "0")
    return F.concat(two(F.hour), F.lit(":"), two(F.minute))


def age_in_weeks(birth: str | Column, on: str | Column) -> Column:
    return F.datediff(col(on), col(birth)) / F.lit(7.0)


def category_text(c: str | Column) -> Column:
    """A categorical value as its level text; blank markers are missing."""
    return blank_to_null(col(c).cast("string"))


def class_parts(c: str | Column) -> dict[str, Column]:
    """Parse a class restriction into prefix, money code, CND flag and suffix.

    The first space-separated piece is split on a literal '$': the prefix is
    its first part and the code its second, when there are at least two
    parts. A CND anywhere sets the flag; the suffix is two final word
    characters following whitespace.
    """
    text = blank_to_null(c)
    pieces = F.split(F.substring_index(text, " ", 1), r"\$")
    has_code = F.coalesce(F.size(pieces) >= 2, F.lit(False))
    return {
        "prefix": F.when(has_code, F.get(pieces, 0)).otherwise(F.lit("")),
        "code": F.when(has_code & (F.get(pieces, 1) != ""), F.get(pieces, 1)).otherwise(F.lit("0")),
        "cnd": F.coalesce(text.contains("CND"), F.lit(False)).cast("int"),
        "suffix": F.coalesce(F.regexp_extract(text, CLASS_SUFFIX_PATTERN, 1), F.lit("")),
    }


def log_score(margin: str | Column) -> Column:
    """log(1 / (1 + exp(m))) without overflow: -(max(m, 0) + log1p(exp(-|m|)))."""
    m = col(margin)
    return -(F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))))
