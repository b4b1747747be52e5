"""Numeric column expressions.

All of them are built from Spark's own functions so that they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed around parsed texts: ASCII white space, the
# information separators, NEL, no-break space and the Unicode space separators.
_WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A period: a decimal number whose fractional digits are all zero ('2020', '2020.0').
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"
# A value: a decimal number with optional sign, fraction and exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain texts, as nearly all are, need no more than a cast; trimming and testing the others takes many times as long.
_PLAIN_PERIOD = r"^[0-9]{1,9}\z"
_PLAIN_VALUE = r"^-?[0-9]{1,30}(?:\.[0-9]{1,30})?\z"
_MAX_DOUBLE = 1.7976931348623157e308


def strip_ws(text: Column) -> Column:
    """Remove white space around a text; plain ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def parse_period(text: Column) -> Column:
    """Period text to INT when it is a whole decimal number, else NULL.

    '2020' and ' 2020.0 ' give 2020; '2020.5', '2022Q1', 'YR2019' and '' give NULL.
    """
    s = strip_ws(text)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_PLAIN_PERIOD), text.try_cast("int")).when(s.rlike(_WHOLE_NUMBER), whole.try_cast("int"))


def parse_value(text: Column) -> Column:
    """Value text to a finite DOUBLE, else NULL ('abc', 'NaN', '1d', 'n/a', '')."""
    s = strip_ws(text)
    d = F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("double"))
    return F.when(text.rlike(_PLAIN_VALUE), text.try_cast("double")).when(d.between(-_MAX_DOUBLE, _MAX_DOUBLE), d)


def ratio(num: Column, den: Column) -> Column:
    """Quotient that is NULL when either side is missing or the denominator is 0."""
    return F.when(den != 0, num / den)


def pct_change(old: Column, new: Column) -> Column:
    """Percent change from ``old`` to ``new``; NULL for a missing or zero base."""
    return F.when(old != 0, (new - old) / old * 100)


def abs_change(old: Column, new: Column) -> Column:
    """Signed difference ``new - old``."""
    return new - old


def cents(x: Column) -> Column:
    """``x`` times 100 rounded half to even, as a whole decimal.

    Sums of up to 10**10 of them are exact; from 10**26 on, ``x`` counts as NULL.
    """
    return F.rint(x * 100).try_cast("decimal(28,0)")


def round2(x: Column) -> Column:
    """Two decimals, half to even on the binary double: rint(x * 100) / 100."""
    return F.rint(x * 100) / 100


def share_text(pct: Column, no_data: str) -> Column:
    """'12.50%' for a share, or ``no_data`` when the share is NULL."""
    fixed = round2(pct).cast("decimal(38,2)").cast("string")
    return F.when(pct.isNotNull(), F.concat(fixed, F.lit("%"))).otherwise(F.lit(no_data))


FIRST_PERIOD = 2000


def default_period_range(as_of=None) -> tuple[int, int]:
    """Inclusive period range of a fetch: 2000 to the last completed calendar year of ``as_of``.

    ``as_of`` is a date or datetime; by default today's date.
    """
    import datetime as _dt

    day = as_of or _dt.date.today()
    return FIRST_PERIOD, day.year - 1
