"""Column expressions used across the pipeline.

All of them are compositions of built-in Spark functions, so they run inside
the JVM and, apart from the higher-order array functions, inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviour label of a play session; the match is exact (case and spaces count).
PLAY = "play"
# Behaviour label of a purchase.
PURCHASE = "purchase"

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a finite double; false for null, NaN and both infinities.

    Spark orders NaN above +infinity, so ``x < inf`` rejects NaN and +inf at once.
    """
    x = col(c)
    return (x > F.lit(-math.inf)) & (x < F.lit(math.inf))


def is_valid_play(
    behavior: str = "behavior",
    amount: str = "hours",
    user: str = "user_id",
    item: str = "game",
    label: str = PLAY,
) -> Column:
    """A play record with a positive, finite amount and both keys present.

    Null amounts, zero, negatives, NaN and infinities fail, and so do labels
    that differ from ``label`` only in case or spaces.  Every conjunct is a
    simple comparison, so the whole predicate can reach a Parquet scan.
    """
    x = F.col(amount)
    return (
        (F.col(behavior) == F.lit(label))
        & (x > F.lit(0.0))
        & (x < F.lit(math.inf))
        & F.col(user).isNotNull()
        & F.col(item).isNotNull()
    )


def is_play_candidate(behavior: str = "behavior", amount: str = "hours", label: str = PLAY) -> Column:
    """A play record whose amount compares above zero, NaN and +infinity included.

    ``isnan`` is part of the predicate so that Parquet row-group statistics,
    which do not track NaN, can never be used to skip a group holding one.
    """
    x = F.col(amount)
    return (F.col(behavior) == F.lit(label)) & (F.isnan(x) | (x > F.lit(0.0)))


def clean_text(c: str | Column) -> Column:
    """Lower-case with the full Unicode mapping, then turn every character other
    than ASCII ``a-z`` and ``0-9`` into one space.  Spaces are neither trimmed nor
    collapsed; null stays null."""
    return F.regexp_replace(F.lower(col(c)), "[^a-z0-9]", " ")


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two double arrays, summed from the first element on."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


SIGNIFICANT_DIGITS = 12


def steady_hours(c: str | Column) -> Column:
    """A sum of hours of any finite size, to twelve significant digits, which hides
    the order of addition."""
    total = col(c)
    places = F.lit(SIGNIFICANT_DIGITS - 1) - F.floor(F.log10(total))
    up, down = F.pow(F.lit(10.0), places), F.pow(F.lit(10.0), -places)
    rounded = F.when(places >= 0, F.rint(total * up) / up).otherwise(F.rint(total / down) * down)
    return F.when((total > 0) & (places < 300), rounded).otherwise(total)


def exact_hours_sum(c: str | Column) -> Column:
    """Total hours of a group, the same on every partitioning."""
    return steady_hours(F.sum(col(c)))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    micros = F.unix_micros(col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hash_normal(*parts: str | Column) -> Column:
    """A standard-normal draw from the key, by the Box-Muller transform on two
    32-bit slices of the MD5 of the '|'-joined parts: hex digits 1-8 and 9-16
    give 32-bit integers h1, h2, and u = (h + 0.5) / 2^32.  MD5 makes the draw
    a function of the key alone, the same on every partitioning and rerun."""
    digest = F.md5(F.concat_ws("|", *[col(p) for p in parts]))
    u1 = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    u2 = (F.conv(F.substring(digest, 9, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def hash_normal_vector(seed: int, side: str | Column, key: str | Column, k: int, scale: float = 1.0) -> Column:
    """An array of ``k`` independent normal draws with standard deviation
    ``scale``, drawn from ``seed|side|key|j`` for ``j`` in ``0..k-1``."""
    side_c = F.lit(side) if isinstance(side, str) else side

    def draw(j: Column) -> Column:
        z = hash_normal(F.lit(str(seed)), side_c, col(key), j.cast("string"))
        return z if scale == 1.0 else z * F.lit(float(scale))

    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), draw)


def momentum_scan(g: str | Column, momentum: float) -> Column:
    """Element ``k`` of the result is ``sum over j <= k of momentum^(k-j) * g[j]``,
    the step of a momentum accumulator that restarts at zero and runs across
    the dimensions of one update."""
    gc = col(g)
    return F.transform(
        gc,
        lambda _x, k: F.aggregate(F.slice(gc, 1, k + 1), F.lit(0.0), lambda acc, v: acc * F.lit(momentum) + v),
    )
