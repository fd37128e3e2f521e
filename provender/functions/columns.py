"""Column expressions built only from built-in Spark functions.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from provender.config import DEFAULT, Settings


def blank_default(c: Column, label: str) -> Column:
    """NULL or '' becomes ``label``; anything else, ' ' included, is kept."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(label)).otherwise(c)


def zero_fallback(reported: Column, alternative: Column) -> Column:
    """``reported`` unless it is NULL or 0; then ``alternative``; 0 if that is NULL too."""
    return F.coalesce(F.when(reported != 0, reported), alternative, F.lit(0))


def zero_fill(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def as_double(c: Column) -> Column:
    return c.cast("double")


def week_start(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def is_month_end(d: Column) -> Column:
    return d == F.last_day(d)


def flag(c: Column) -> Column:
    """'Y' when the condition holds, else 'N' (also for NULL)."""
    return F.when(c, F.lit("Y")).otherwise(F.lit("N"))


def exact_mean(c: Column) -> Column:
    """Mean as a double: exact decimal sum, cast once, divided once.

    NULLs are skipped; the mean of no values is NULL.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def exact_sum(c: Column) -> Column:
    """Sum in the input's own (decimal) type, cast to double at the end."""
    return F.sum(c).cast("double")


def parent_market(market: Column, settings: Settings = DEFAULT) -> Column:
    """Replace every occurrence of the code's last two characters by '-0'.

    '123-4' gives '123-0'; '123-12' gives '-03--0' because '12' occurs twice.
    """
    tail = F.substring(market, -2, 2)
    return F.when(market == F.lit(""), market).otherwise(
        F.replace(market, tail, F.lit(settings.parent_market_suffix))
    )


def operator_label(country: Column, settings: Settings = DEFAULT) -> Column:
    return F.when(country == F.lit(settings.canada), F.lit(settings.operator_canada)).otherwise(
        F.lit(settings.operator_default)
    )


def base_currency(country: Column, settings: Settings = DEFAULT) -> Column:
    return F.when(country == F.lit(settings.canada), F.lit(settings.currency_canada)).otherwise(
        F.lit(settings.currency_default)
    )


def not_like_all(c: Column, patterns: tuple[str, ...]) -> Column:
    """SQL ``c NOT LIKE p1 AND c NOT LIKE p2 ...``: NULL (so false in a filter) for NULL ``c``."""
    cond = None
    for p in patterns:
        term = ~c.like(p)
        cond = term if cond is None else (cond & term)
    return cond


def content_key(columns: list[Column]) -> Column:
    """A 128-bit fingerprint of several values, NULLs included, that stands for them in a shuffle."""
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"h{seed}") for seed in (1, 2)])
