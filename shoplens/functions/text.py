"""String, list and number expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_all(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every piece, trailing empty ones included."""
    return F.split(_col(c), re.escape(sep), -1)


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Split on a literal separator the way ``java.lang.String.split`` does.

    Leading and inner empty pieces are kept, trailing empty pieces are dropped. An empty
    string gives one empty piece; a string of separators only gives no piece; NULL stays NULL.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, "(?:" + re.escape(sep) + ")+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII decimal digits."""
    return _col(c).rlike(_DIGITS)


def is_long_text(c: Column | str) -> Column:
    """True when the text is an optional '-' and digits that fit in a signed 64-bit integer."""
    c = _col(c)
    return c.rlike(_SIGNED_DIGITS) & c.try_cast("bigint").isNotNull()


def null_text(c: Column | str) -> Column:
    """The text 'null' becomes SQL NULL; anything else is kept."""
    c = _col(c)
    return F.when(c == "null", F.lit(None).cast("string")).otherwise(c)


def usable_list(c: Column | str) -> Column:
    """A comma list is usable when it is neither NULL nor the text 'null'."""
    c = _col(c)
    return c.isNotNull() & (c != "null")


def list_items(c: Column | str) -> Column:
    """The comma-separated pieces of a usable list, as written; NULL for an unusable one."""
    c = _col(c)
    return F.when(usable_list(c), split_all(c, ","))


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero (SQL ``div``): -7 div 2 is -3."""
    return F.call_function("div", _col(a), _col(b))


def int_mean(c: Column | str) -> Column:
    """Aggregate: sum of non-NULL values divided by their number, truncated toward zero.

    NULL when there is no non-NULL value. Both parts are ordinary partial aggregates.
    """
    c = _col(c)
    return F.when(F.count(c) > 0, int_div(F.sum(c), F.count(c)))


def prefix_name(c: Column | str) -> Column:
    """'Name: ' followed by the text; a NULL gives 'Name: null'."""
    return F.concat(F.lit("Name: "), F.coalesce(_col(c), F.lit("null")))


def code_point_initial(c: Column | str) -> Column:
    """The first Unicode code point of the text, case kept."""
    return F.substring(_col(c), 1, 1)
