"""Small Column expressions used by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchcraft.functions.codes import LOG_YEAR

# Token separators of a whitespace tokenizer: space, tab, line feed, carriage
# return and form feed.  Vertical tab and no-break space are token characters.
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """Array of the maximal runs of non-separator characters of ``text``."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def strip_one_cr(text: Column) -> Column:
    """``text`` without one trailing carriage return, if it has one."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``seed`` and the given columns.

    It depends only on the values, never on partitioning or row order, so
    samples and splits drawn from it repeat exactly.
    """
    return F.xxhash64(F.lit(int(seed)).cast("long"), *cols)


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """A repeatable pseudo-random double in [0, 1) from ``seed`` and columns."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(1 << 30)).cast("double") / float(1 << 30)


def event_date(month: Column | str = "month", day: Column | str = "day",
               year: int = LOG_YEAR) -> Column:
    """The event date as ``yyyy-MM-dd`` text, NULL when month or day is NULL."""
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(F.lit(f"{year:04d}-"), F.lpad(m.cast("string"), 2, "0"),
                    F.lit("-"), F.lpad(d.cast("string"), 2, "0"))


def null_safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
