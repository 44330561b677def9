"""Column expressions for keys and whole-row comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(columns) -> Column:
    """A key rendered as text: parts joined by '|', a NULL part as ''.

    ``concat_ws`` alone skips NULLs, which would make ('a', NULL) and
    (NULL, 'a') look alike, so each part is coalesced first.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def encode_row(columns) -> Column:
    """An injective text encoding of several columns, NULL kept distinct.

    Each part is length-prefixed, so no two different value combinations
    (NULLs included) give the same string.  Used where a single value must
    stand for a combination, e.g. in approximate distinct counts.
    """
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit("~")))
    return F.concat_ws("/", *parts)


DIGEST = ("_digest_a", "_digest_b")


def key_digest(columns) -> list[Column]:
    """A combination of values as 128 bits, in the two columns ``DIGEST``; NULLs count as values.

    For comparing very many keys with little to move: two different ones of a
    billion share a digest with a chance of about 1 in 10^20.
    """
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(i), *nulls, *columns).alias(name) for i, name in enumerate(DIGEST)]


def all_equal_null_safe(pairs) -> Column:
    """True when every (left, right) column pair is equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in pairs])
