"""How a reward reason is labelled.

A reward reason names the ad placement a player watched.  Reasons that contain
a hyphen belong to the featured placement family, called VALE; every other
non-NULL reason is NOT_VALE.  Matching is on the exact text: case, spaces and
other dash characters (such as an en dash) are not normalised.

Three labelling rules exist and deliberately disagree:

* placement / ad class need the hyphen;
* position needs the reason to *start* with a squad position, hyphen or not;
* the daily trend label needs the hyphen and cuts the reason just after the
  first position word it contains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker of the featured (VALE) placement family: ASCII hyphen-minus only.
VALE_MARKER = "-"
VALE = "VALE"
NOT_VALE = "NOT_VALE"

# Squad positions that featured placements are named after, in matching order.
POSITIONS = ("ATTACK", "DEFENCE", "MIDFIELD")

REASON = "va_reward_reason"
REVENUE = "revenue_usd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_vale(reason: str | Column = REASON) -> Column:
    """True for a reason of the featured family; NULL for a NULL reason."""
    return _col(reason).contains(VALE_MARKER)


def placement(reason: str | Column = REASON) -> Column:
    """'VALE' for featured reasons, otherwise the reason itself (NULL stays NULL)."""
    r = _col(reason)
    return F.when(r.contains(VALE_MARKER), F.lit(VALE)).otherwise(r)


def ad_class(reason: str | Column = REASON) -> Column:
    """'VALE' or 'NOT_VALE'; NULL for a NULL reason."""
    r = _col(reason)
    return F.when(r.contains(VALE_MARKER), F.lit(VALE)).when(r.isNotNull(), F.lit(NOT_VALE))


def position(reason: str | Column = REASON, positions: tuple[str, ...] = POSITIONS) -> Column:
    """The squad position a reason starts with, else NULL.  No hyphen is needed."""
    r = _col(reason)
    expr = None
    for word in positions:
        expr = (F.when if expr is None else expr.when)(r.startswith(word), F.lit(word))
    return expr


def trend_label(reason: str | Column = REASON, positions: tuple[str, ...] = POSITIONS) -> Column:
    """Daily trend label of a reason.

    NULL for NULL, 'NOT_VALE' without the hyphen, else the reason cut just after
    the earliest occurrence of a position word (so 'COUNTER_ATTACK-1' gives
    'COUNTER_ATTACK'), or the whole reason when it names no position.
    """
    r = _col(reason)
    words = "|".join(positions)
    # Evaluated once per row: the cut, or '' when no position word occurs.
    prefix = F.regexp_extract(r, f"(?s)^(.*?(?:{words}))", 1)
    # A NULL reason fails the first test and yields NULL from the second branch.
    return F.when(~r.contains(VALE_MARKER), F.lit(NOT_VALE)).otherwise(
        F.coalesce(F.nullif(prefix, F.lit("")), r)
    )


def counted_vale(reason: str | Column = REASON, revenue: str | Column = REVENUE) -> Column:
    """A counted VALE view: featured reason and a reported revenue."""
    return _col(reason).contains(VALE_MARKER) & _col(revenue).isNotNull()


def counted_not_vale(reason: str | Column = REASON, revenue: str | Column = REVENUE) -> Column:
    """A counted NOT_VALE view: non-NULL reason without the marker, with revenue."""
    r = _col(reason)
    return r.isNotNull() & ~r.contains(VALE_MARKER) & _col(revenue).isNotNull()


def counted_view(reason: str | Column = REASON, revenue: str | Column = REVENUE) -> Column:
    """Any counted view: a non-NULL reason with a reported revenue."""
    return _col(reason).isNotNull() & _col(revenue).isNotNull()
