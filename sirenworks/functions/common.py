"""Small column helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def usable_delay(c: Column | str = "delay") -> Column:
    """True when a delay is present and a number (not NULL, not NaN)."""
    c = as_col(c)
    return c.isNotNull() & ~F.isnan(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den in double precision; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def with_parsed(df, **exprs: Column):
    """Add columns computed once per row, even when later filters use them several times.

    Catalyst substitutes a projected expression into every filter and
    expression that refers to it, so an expensive parse (a pattern match, a
    date parse) can run several times per row. Producing the values from a
    one-element ``inline`` generator stops that: filters cannot move below a
    generator, so each value is computed exactly once.
    """
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
