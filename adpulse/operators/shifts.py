"""When did a placement's daily ad revenue move to a new level?"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels as L
from adpulse.functions.measures import money_sum_double


def level_periods(values: np.ndarray) -> list[int]:
    """Where the periods of steady level in a series begin, the first at 0.

    The periods make the squared deviations from their means, plus a penalty per
    cut, as small as possible.  The penalty is the mean squared step between
    neighbours times the logarithm of the length.  Of equally good solutions the
    one with the fewest and then the earliest cuts is taken.  Time grows with
    the square of the length, that is of the number of days.
    """
    n = len(values)
    if n < 2:
        return [0] if n else []
    penalty = np.mean(np.diff(values) ** 2) * np.log(n)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    # Rounding errors must not decide between solutions that are equally good.
    close = 1e-10 * (squares[-1] + penalty)
    ends = np.arange(n + 1)
    cost, cuts, then = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n], cuts[n] = -penalty, -1
    for i in range(n - 1, -1, -1):
        end = ends[i + 1 :]
        spread = squares[end] - squares[i] - (sums[end] - sums[i]) ** 2 / (end - i)
        total = np.maximum(spread, 0) + penalty + cost[end]
        best = np.flatnonzero(total <= total.min() + close)
        j = best[np.argmin(cuts[end[best]])]
        cost[i], cuts[i], then[i] = total[j], cuts[end[j]] + 1, end[j]
    starts = [0]
    while then[starts[-1]] < n:
        starts.append(int(then[starts[-1]]))
    return starts


def placement_revenue_shifts(ad_views: DataFrame) -> DataFrame:
    """Per placement: the periods between shifts of its daily revenue, with the mean revenue per day.

    A series covers every calendar date of the log, with 0 where a placement
    earned nothing, so it is as long as the log has days and fits in any task.
    """
    dated = ad_views.where(F.col("date").isNotNull())
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    daily = dated.groupBy(L.placement().alias("placement"), "date").agg(
        F.coalesce(money_sum_double(L.REVENUE), F.lit(0.0)).alias("revenue")
    )

    def periods(rows: pa.Table) -> pa.Table:
        revenue = np.zeros((last - first).days + 1)
        revenue[[(day - first).days for day in rows["date"].to_pylist()]] = rows["revenue"].to_numpy()
        starts = level_periods(revenue)
        ends = [*starts[1:], len(revenue)]
        day = lambda n: first + dt.timedelta(days=int(n))
        return pa.table(
            {
                "placement": pa.array([rows["placement"][0].as_py()] * len(starts), pa.string()),
                "first_date": pa.array([day(start) for start in starts], pa.date32()),
                "last_date": pa.array([day(end - 1) for end in ends], pa.date32()),
                "mean_revenue": [float(revenue[start:end].mean()) for start, end in zip(starts, ends)],
            }
        )

    return daily.groupBy("placement").applyInArrow(
        periods, "placement string, first_date date, last_date date, mean_revenue double"
    )
