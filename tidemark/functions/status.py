"""Order status order and the direction of a status change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forward order of the order lifecycle, first to last.
STATUS_ORDER = ("created", "approved", "invoiced", "processing", "shipped", "delivered")
# Statuses an order never leaves in the normal course.
TERMINAL_STATUSES = ("canceled", "unavailable")


def status_rank(status: Column, order=STATUS_ORDER) -> Column:
    """1-based rank of a status in ``order``; NULL for any other value."""
    pairs = []
    for i, s in enumerate(order, start=1):
        pairs += [F.lit(s), F.lit(i)]
    return F.create_map(*pairs)[status]


def is_known(status: Column, order=STATUS_ORDER, terminal=TERMINAL_STATUSES) -> Column:
    return status.isin(*order, *terminal)


def change_direction(from_status: Column, to_status: Column, order=STATUS_ORDER,
                     terminal=TERMINAL_STATUSES) -> Column:
    """'unknown', 'backward' or 'forward' for a change between two different statuses.

    Leaving a terminal status, or moving to a lower rank, is backward.
    Statuses compare exactly (case and white space matter).
    """
    known = is_known(from_status, order, terminal) & is_known(to_status, order, terminal)
    backward = (from_status.isin(*terminal)
                | (status_rank(to_status, order) < status_rank(from_status, order)))
    return (F.when(~known, F.lit("unknown"))
            .when(backward, F.lit("backward"))
            .otherwise(F.lit("forward")))


def is_backward(from_status: Column, to_status: Column, order=STATUS_ORDER,
                terminal=TERMINAL_STATUSES) -> Column:
    """A change to a different status that leaves a terminal one or lowers a known rank."""
    differs = ~from_status.eqNullSafe(to_status)
    leaves_terminal = from_status.isin(*terminal)
    lower = status_rank(to_status, order) < status_rank(from_status, order)
    return F.coalesce(differs & (leaves_terminal | lower), F.lit(False))


def direction_of(from_status: str | None, to_status: str | None, order=STATUS_ORDER,
                 terminal=TERMINAL_STATUSES) -> str:
    """The same rule as :func:`change_direction`, for one pair of Python values."""
    known = set(order) | set(terminal)
    if from_status not in known or to_status not in known:
        return "unknown"
    if from_status in terminal:
        return "backward"
    if to_status in order and order.index(to_status) < order.index(from_status):
        return "backward"
    return "forward"
