"""Column expressions used across the reports.

Every function here returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region codes: 0 is the nation, 1..47 are the regions (prefecture codes).
NATION_CODE = 0
FIRST_REGION = 1
LAST_REGION = 47

# Official names as used by the census and population workbooks.
NATION_OFFICIAL_NAME = "合計"  # grand total row of the workbooks
METROPOLIS_SUFFIX = "都"  # the capital, code 13
URBAN_SUFFIX = "府"  # the two urban prefectures, codes 26 and 27
PREFECTURE_SUFFIX = "県"  # every other region except code 1
CAPITAL_CODE = 13
URBAN_CODES = (26, 27)
UNSUFFIXED_CODE = 1

# Trend labels: rise, fall and no change.
RISE_MARK = "↑ "
FALL_MARK = "↓ "
NO_CHANGE = "変化なし"

# Ten thousand persons, the unit of population shown in tables.
TEN_THOUSAND_UNIT = "万"

# Accepted date spellings: ISO with zero padding, and year/month/day with
# optional padding. Anything else (spaces, signs, other digits) is rejected.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
REGION_CODE_PATTERN = r"^[0-9]{1,2}\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy/M/d`` text to a date; NULL for any other
    form and for impossible calendar days such as 2021-02-30.

    The common ISO form is recognised by its shape and converted with a strict
    cast (which rejects impossible days); only the rare slash form goes through
    a date formatter.
    """
    t = col_(text)
    sep = F.substring(t, 5, 1)
    iso_shape = (F.length(t) == 10) & (sep == "-") & t.rlike(ISO_DATE_PATTERN)
    return (F.when(iso_shape, t.try_cast("date"))
            .when((sep == "/") & t.rlike(SLASH_DATE_PATTERN), F.try_to_date(t, "yyyy/M/d")))


def parse_region_code(text: Column | str) -> Column:
    """Region code text of one or two ASCII digits as an int in 1..47, else NULL.

    ``'7'`` equals ``'07'``; ``'0'``, ``'00'``, ``'48'`` and longer text give NULL.
    The length test runs first so that very long junk codes are rejected cheaply.
    """
    t = col_(text)
    code = t.try_cast("int")
    ok = (F.length(t) <= 2) & t.rlike(REGION_CODE_PATTERN) & code.between(FIRST_REGION, LAST_REGION)
    return F.when(ok, code)


def official_name(region_code: Column | str, region_name: Column | str) -> Column:
    """The official region name the workbooks use, derived from the short name.

    Code 0 is the workbooks' grand total row; code 1 keeps its short name;
    code 13 takes the metropolis suffix, 26 and 27 the urban suffix, and all
    other codes the prefecture suffix. Names are not trimmed or folded.
    """
    code, name = col_(region_code), col_(region_name)
    return (F.when(code == NATION_CODE, F.lit(NATION_OFFICIAL_NAME))
            .when(code == UNSUFFIXED_CODE, name)
            .when(code == CAPITAL_CODE, F.concat(name, F.lit(METROPOLIS_SUFFIX)))
            .when(code.isin(*URBAN_CODES), F.concat(name, F.lit(URBAN_SUFFIX)))
            .otherwise(F.concat(name, F.lit(PREFECTURE_SUFFIX))))


def coverage_pct(cumulative: Column | str, population: Column | str) -> Column:
    """Cumulative doses as a percentage of population, uncapped.

    Divides before multiplying; NULL when the population is NULL or 0.
    """
    return F.try_divide(col_(cumulative).cast("double"), col_(population).cast("double")) * F.lit(100.0)


def round_half_up(x: Column | str) -> Column:
    """``trunc(x + 0.5)`` as a long: 2.5 gives 3, -2.5 gives -2, -3.0 gives -2."""
    return (col_(x) + F.lit(0.5)).cast("long")


def trend_label(change: Column | str) -> Column:
    """``'↑ d'`` for a rise, ``'↓ d'`` for a fall (d the magnitude with thousands
    separators), ``'変化なし'`` for no change and NULL for an unknown change."""
    d = col_(change)
    return (F.when(d > 0, F.concat(F.lit(RISE_MARK), F.format_number(d, 0)))
            .when(d < 0, F.concat(F.lit(FALL_MARK), F.format_number(F.abs(d), 0)))
            .when(d == 0, F.lit(NO_CHANGE)))


def epoch_day(day: Column | str) -> Column:
    """Whole days since 1970-01-01."""
    return F.unix_date(col_(day))


def day_from_epoch(days: Column | str) -> Column:
    return F.date_from_unix_date(col_(days))


def with_separators(n: Column | str) -> Column:
    """An integer with comma thousands separators, e.g. ``'1,234'`` or ``'-5'``."""
    return F.format_number(col_(n), 0)


def percent_text(p: Column | str, decimals: int = 1) -> Column:
    """A percentage with a fixed number of decimals, correctly rounded from the
    stored double, followed by ``%``; no grouping separators."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.concat(F.call_function("format_number", col_(p), F.lit(pattern)), F.lit("%"))


def ten_thousands_text(n: Column | str) -> Column:
    """Population in truncated units of ten thousand, with separators and ``万``."""
    v = col_(n).cast("long")
    units = ((v - v % 10000) / 10000).cast("long")  # truncates toward zero, exactly
    return F.concat(with_separators(units), F.lit(TEN_THOUSAND_UNIT))


def long_date_text(day: Column | str) -> Column:
    return F.date_format(col_(day), "yyyy-MM-dd")


def short_date_text(day: Column | str) -> Column:
    return F.date_format(col_(day), "yy-MM-dd")
