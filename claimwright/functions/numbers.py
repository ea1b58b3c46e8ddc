"""Percentages, monetary aggregates and deterministic pseudo-random numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, decimals: int = 0) -> Column:
    """Round ties away from zero, matching decimal arithmetic.

    A quotient of two amounts can be an exact tie in decimal while its double is one ULP too small,
    so `round` would round it down. Scaling up by a few ULPs corrects this. It also avoids the
    decimal string conversion in `round`, which is used only as a fallback for very large values.
    """
    scale = 10.0**decimals
    rounded = F.rint(value * (scale * (1 + 2e-15))) / scale + 0.0
    return F.when(F.abs(value) < 1e12 / scale, rounded).otherwise(
        F.round(value, decimals)
    )


def percent(part: Column, total: Column, decimals: int) -> Column:
    """Return `part` as a percentage of `total`, rounded half up, or null if `total` is 0."""
    return round_half_up(F.try_divide(part * 100.0, total), decimals)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def exact_fraction_of(count: Column, fraction: float) -> Column:
    """Multiply `count` by `fraction` in decimal arithmetic, so that 7% of 100 is exactly 7."""
    return count * F.lit(Decimal(str(fraction)))


def money_sum(amount: Column) -> Column:
    """Sum monetary amounts independently of row order, at the speed of a floating-point sum.

    Whole cents are summed exactly. Any fractional cents are summed separately.
    """
    cents = F.rint(amount * 100)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def money_mean(amount: Column) -> Column:
    return F.try_divide(money_sum(amount), F.count(amount))


def log_bucket(value: Column, width: float) -> Column:
    """Return the log-scale bucket index. Buckets preserve order and have equal relative `width`."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) / width)


def deterministic_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the arguments.

    Unlike `rand`, it is stable across repartitioning and task retries. Different salts give
    independent draws, so that label noise, for example, is not concentrated in a single fold.
    """
    digest = F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / float(16**13)
