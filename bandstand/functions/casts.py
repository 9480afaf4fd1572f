"""Casts and arithmetic that tolerate dirty text the way the source systems did."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_double(text: Column) -> Column:
    """Decimal text to double; blanks around the number are ignored, anything else gives NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))


def lenient_int(text: Column) -> Column:
    """Text to int through double, truncating toward zero ('33.8' gives 33).

    Non-numbers, NaN, infinities and values outside the int range give NULL.
    """
    d = lenient_double(text)
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(2147483648.0))
    return F.when(ok, d.try_cast("int"))


def strict_int(text: Column, pattern: str = r"^[+-]?[0-9]+\z") -> Column:
    """Whole-number text to int; '' and NULL give NULL, other non-integers give NULL too.

    Use together with a reject check when bad values must be reported rather than nulled.
    """
    return F.when(text.rlike(pattern), text.try_cast("int"))


WHOLE = r"^[+-]?[0-9]+\z"


def readable(types: Mapping[str, str], place: Sequence[str] = ()) -> Column:
    """A filter that keeps every row, but stops the job at text that is not a number of the column's type.

    ``types`` maps text columns to the numeric types they are read as. '' and NULL are not numbers. The error
    names the column, its text and the columns in ``place``. As a filter it also runs in a job that reads none
    of the columns.
    """
    check = F.lit(True)
    for name, kind in types.items():
        text = F.col(name)
        whole = kind in ("int", "bigint", "smallint", "tinyint")
        good = text.rlike(WHOLE if whole else NUMBER) & text.try_cast(kind).isNotNull()
        where = [F.concat(F.lit(f" {c} "), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))) for c in place]
        message = F.concat(F.lit(f"{name} is not a number: '"), F.coalesce(text, F.lit("NULL")), F.lit("'"), *where)
        check = F.when(F.coalesce(good, F.lit(False)), check).otherwise(F.raise_error(message).cast("boolean"))
    return check


def whole_decimal(x: Column) -> Column:
    """Store a number at scale 0, rounding half away from zero (decimal(18,0)).

    NaN and values beyond 18 digits give NULL instead of failing the job.
    """
    return x.try_cast("decimal(18,0)")


def safe_ratio(a: Column, b: Column) -> Column:
    """Floating division; a zero or NULL divisor gives NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def approx_age(year: Column, birth_year: Column) -> Column:
    """year - birth_year when that difference is positive, else NULL; so is the age of a NaN year."""
    diff = year - birth_year
    return F.when((diff > 0) & ~F.isnan(diff), diff)
