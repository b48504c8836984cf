"""Seeded, partition-independent random draws.

A draw is a function of a row key and a seed only: the first eight hex digits
of the MD5 of ``"<seed>|<stream>|<key>"`` divided by 2^32. The same key and
seed always give the same value, whatever the partitioning or row order, and
rows with equal keys get equal draws. ``stream`` separates independent draws
for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 32)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_draw(key, seed: int, stream: str = "") -> Column:
    """A uniform draw in [0, 1) for each key."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(stream), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(_SCALE)


def uniform_between(key, seed: int, low: float, high: float, stream: str = "") -> Column:
    """A uniform draw in [low, high)."""
    return F.lit(float(low)) + uniform_draw(key, seed, stream) * F.lit(float(high) - float(low))


def normal_draw(key, seed: int, mean: float = 0.0, std: float = 1.0, stream: str = "") -> Column:
    """A normal draw by the Box-Muller transform of two independent uniforms."""
    u1 = F.lit(1.0) - uniform_draw(key, seed, stream + "n1")  # in (0, 1]
    u2 = uniform_draw(key, seed, stream + "n2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
    return F.lit(float(mean)) + F.lit(float(std)) * z


def whole_between(key, seed: int, low: int, high: int, stream: str = "") -> Column:
    """A whole number in [low, high) as a double."""
    span = int(high) - int(low)
    return (F.lit(int(low)) + F.floor(uniform_draw(key, seed, stream) * F.lit(span))).cast("double")
