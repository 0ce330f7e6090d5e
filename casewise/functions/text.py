"""String and number column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"

# Runs of letters or of non-letters; each letter run is capitalized on its own.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"

# White space as Python's str.split() sees it: Unicode spaces plus the
# information separators U+001C..U+001F that Java's \s does not cover.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def title_case(c: Column) -> Column:
    """Title case per run of letters: ``drug-induced LIVER`` -> ``Drug-Induced Liver``.

    Spark's ``initcap`` only splits on spaces, so the text is split into runs of
    letters and non-letters first and every run is capitalized separately.
    """
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def title_or_dash(c: Column) -> Column:
    """Title case for display, an em dash for an empty string, NULL kept."""
    return F.when(c == "", F.lit(EM_DASH)).otherwise(title_case(c))


def pct_half_up(part: Column, whole: Column, scale: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero, as a double; NULL when whole is 0.

    Computed exactly in integers: ``floor((2 * 100 * 10^scale * part + whole) / (2 * whole))``.
    """
    q = 100 * 10 ** scale
    num = F.lit(2 * q) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    scaled = (num - F.pmod(num, den)) / den
    return F.when(whole == 0, F.lit(None).cast("double")).otherwise(F.round(scaled).cast("long") / float(10 ** scale))


_TWO_60 = float(2 ** 60)


def round_half_even(x: Column, scale: int) -> Column:
    """Round a non-negative double to ``scale`` decimals, exact ties to even.

    Rounds the exact binary value, as Python's ``round`` does. Spark's ``bround``
    on a double rounds its shortest decimal text instead, which turns values such
    as 0.35 (binary 0.34999...) up. The integer part is split off, the fraction
    is scaled by 2^60 (exact for any double of at least 2^-8) and the decision is
    made in decimal integers.
    """
    q = 10 ** scale
    whole = F.floor(x)
    frac = x - whole
    unit = F.lit(2 ** 60).cast("decimal(38,0)")
    num = F.floor(frac * _TWO_60).cast("decimal(38,0)") * F.lit(q)
    guess = F.floor(frac * float(q)).cast("decimal(38,0)")
    rem0 = num - guess * unit
    n = F.when(rem0 < 0, guess - 1).when(rem0 >= unit, guess + 1).otherwise(guess)
    twice = (num - n * unit) * F.lit(2)
    up = F.when(twice > unit, 1).when(twice < unit, 0).otherwise(F.pmod(n, F.lit(2)))
    digits = whole.cast("decimal(38,0)") * F.lit(q) + n + up
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(digits.cast("double") / float(q))


def clean_name(c: Column) -> Column:
    """Drug-name normal form: white space runs collapsed to one space, trimmed,
    lower-cased. An empty string gives NULL; a blank one gives ``''``."""
    return F.lower(F.trim(F.regexp_replace(F.nullif(c, F.lit("")), WHITESPACE_RUN, " ")))
