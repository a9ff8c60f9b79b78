"""Column expressions shared by the models, loads and stream codecs.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schemas import MONEY

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes and their descriptions; any other value, null included,
# is described as 'EMPTY'.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

_INT_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c) -> Column:
    """Trimmed text, with the empty string read as null."""
    t = F.trim(col_(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def parse_int(text, type_="bigint", trimmed: bool = False) -> Column:
    """Integer from text; integral decimals such as '1.0' are accepted.

    Returns null for anything else.  ``trimmed`` says the text is already
    trimmed with empty as null.
    """
    t = col_(text) if trimmed else empty_as_null(text)
    return F.when(t.rlike(_INT_TEXT),
                  F.regexp_replace(t, r"\.0*$", "").try_cast(type_))


def parse_double(text, trimmed: bool = False) -> Column:
    """Double from plain decimal text; 'NaN', 'n/a' and friends are null."""
    t = col_(text) if trimmed else empty_as_null(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_time(text, trimmed: bool = False) -> Column:
    """Zoneless timestamp from exactly 'yyyy-MM-dd HH:mm:ss' text, else null."""
    t = col_(text) if trimmed else empty_as_null(text)
    return F.when(t.rlike(_TIME_TEXT), t.try_cast("timestamp_ntz"))


def text_to_int(c, type_="bigint") -> Column:
    """Convert an id held as text (or already numeric) to an integer.

    A value that does not convert becomes null; integral decimals such as
    '1.0' convert.
    """
    return parse_int(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), type_)


def payment_description(payment_type) -> Column:
    """Describe a payment type code (1..6); anything else, null included, is 'EMPTY'."""
    code = col_(payment_type).cast("string").try_cast("bigint")
    expr = None
    for k, label in PAYMENT_TYPES.items():
        expr = (F.when(code == k, F.lit(label)) if expr is None
                else expr.when(code == k, F.lit(label)))
    return expr.otherwise(F.lit("EMPTY"))


def time_text(c) -> Column:
    """Canonical text of a timestamp: 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(col_(c), TIME_FORMAT)


def surrogate_key(*cols) -> Column:
    """Trip id: lower-case hex MD5 of the values' text joined by '-'.

    Timestamps print as 'yyyy-MM-dd HH:mm:ss'; a null prints as the
    sentinel '_null_' so that it differs from the empty string.
    """
    parts = []
    for c in cols:
        c = col_(c)
        parts.append(F.coalesce(c.cast("string"), F.lit("_null_")))
    return F.md5(F.concat_ws("-", *parts))


def row_fingerprint(parts, binary: bool = False, sep: str = "") -> Column:
    """MD5 of canonical texts joined by ``sep`` (none by default); null as ''.

    ``parts`` are Columns already rendered as canonical text.  Returns lower
    hex text, or the 16 raw bytes when ``binary``.
    """
    joined = F.concat_ws(sep, *[F.coalesce(col_(p), F.lit("")) for p in parts])
    digest = F.md5(joined)
    return F.unhex(digest) if binary else digest


def money(c) -> Column:
    """Exact decimal(18,4) of a money or distance value."""
    return col_(c).cast(MONEY)


def exact_sum(c) -> Column:
    """Sum of amounts, the same in any order of rows; nulls add nothing, and no amounts at all give 0."""
    return F.coalesce(F.sum(col_(c).cast("decimal(28,10)")), F.lit(0)).cast("double")


def trip_seconds(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def month_start(c) -> Column:
    """First instant of the month of a zoneless timestamp, still zoneless."""
    return F.date_trunc("month", col_(c)).cast("timestamp_ntz")


def day_range(c, day: str) -> Column:
    """``c`` falls on ``day``: from its midnight inclusive to the next, exclusive.

    Written as a range on the raw column so that Parquet can skip row groups.
    """
    start = F.lit(day).cast("timestamp_ntz")
    return (col_(c) >= start) & (col_(c) < F.lit(day).cast("date").cast("timestamp_ntz")
                                 + F.expr("INTERVAL 1 DAY"))


def month_range(c, first_month: str, last_month: str | None = None) -> Column:
    """``c`` falls in the months ``first_month`` .. ``last_month`` (inclusive, 'yyyy-MM')."""
    last_month = last_month or first_month
    start = F.lit(f"{first_month}-01 00:00:00").cast("timestamp_ntz")
    end = F.add_months(F.lit(f"{last_month}-01").cast("date"), 1).cast("timestamp_ntz")
    return (col_(c) >= start) & (col_(c) < end)


def base_code(base) -> Column:
    """Coded base id of a dispatching base such as 'B02884'.

    Drops the first character; when the rest is ASCII digits with value n,
    gives 's/' if n divides by 7, else 'a/' if by 3, else 'e/', followed by n
    in lower-case hex with at least 3 digits.  Otherwise, or for null, null.
    """
    rest = F.substring(col_(base), 2, 1 << 30)
    n = F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))
    hexed = F.lower(F.hex(n))
    padded = F.when(F.length(hexed) < 3, F.lpad(hexed, 3, "0")).otherwise(hexed)
    prefix = (F.when(n % 7 == 0, F.lit("s/"))
              .when(n % 3 == 0, F.lit("a/"))
              .otherwise(F.lit("e/")))
    return F.when(n.isNotNull(), F.concat(prefix, padded))


def from_epoch_millis(c) -> Column:
    """An instant from epoch milliseconds (fractions of a millisecond dropped)."""
    return F.timestamp_millis(F.floor(col_(c).cast("double")).cast("bigint"))
