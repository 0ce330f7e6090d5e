"""Cleaning rules for raw report values, as column expressions.

The rules reproduce how the stored tables were populated from the source
format: which dates read, which numbers are kept, how drug names are
normalized, how flags and codes decode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise.functions.text import clean_name
from casewise.functions.variant import WHITESPACE_CHARS

# Year, month and day as Python's strptime reads them, all dashed or none. Alternatives
# are tried in this order and the first that leads to a match wins (two-digit forms
# first, and a day may also be a space followed by one digit); nothing else may follow.
_DATE = (
    rf"^{WHITESPACE_CHARS}*(?>(?!0000)([0-9]{{4}})(-?)(1[0-2]|0[1-9]|[1-9])\2"
    rf"(?:(3[01]|[12][0-9]|0[1-9]|[1-9])| ([1-9]))){WHITESPACE_CHARS}*\z"
)


def clean_date(raw_text: Column) -> Column:
    """A date from text: stripped, then year-month-day compact (one-digit month
    and day allowed, the longer month preferred) or dashed; impossible dates,
    year 0 and anything else give NULL. ``raw_text`` NULL means no value."""
    # the usual form is told by a much cheaper pattern
    compact = F.concat_ws("-", F.substring(raw_text, 1, 4), F.substring(raw_text, 5, 2), F.substring(raw_text, 7, 2))
    return F.when(raw_text.rlike(r"\A(?!0000)[0-9]{8}\z"), compact.try_cast("date")).when(raw_text.rlike(_DATE), F.regexp_replace(raw_text, _DATE, "$1-$3-$4$5").try_cast("date"))


def clean_measure(value: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """A non-negative measure as ``decimal(precision, scale)`` and its overflow flag.

    NULL for negative or NaN input. The value is rounded half away from zero from
    its shortest decimal form. It overflows when infinite or when the rounded
    value does not fit the column.
    """
    kept = F.when(~F.isnan(value) & (value >= 0), value)
    dec = kept.try_cast(f"decimal({precision},{scale})")
    overflow = kept.isNotNull() & dec.isNull()
    return dec, overflow


def decode_flag(code: Column) -> Column:
    """NULL stays NULL; true exactly when the text form is ``1``."""
    return F.when(code.isNull(), F.lit(None).cast("boolean")).otherwise(code == "1")


def decode_code(code: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Look a code text up in ``mapping``; unmapped or NULL codes give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), code)
    return F.coalesce(looked, F.lit(default)) if default is not None else looked


def clean_drug_name(c: Column) -> Column:
    return clean_name(c)
