"""adpulse: rewarded-ad and player-engagement analytics on Apache Spark.

The library answers one product question: does the rewarded-ad feature of a
free-to-play football-management game pay off, and how do the players who watch
ads differ from those who do not?  It works on two tables:

* ``ad_views`` - the ad log, one row per watched ad (date, player, time,
  reward reason, revenue);
* ``player_days`` - the daily player snapshot, one row per player per active
  day (44 columns of activity, purchases and token economy).

Every analysis is a pure function from DataFrames to a DataFrame, so Spark's
optimizer sees one lazy plan and decides how to scan, shuffle and join.

Layout:

* :mod:`adpulse.sources` - typed readers for the tables and for raw CSV exports;
* :mod:`adpulse.functions` - shared column expressions (labels, exact rounding,
  statistics);
* :mod:`adpulse.operators` - the analyses, DataFrame in, DataFrame out;
* :mod:`adpulse.plans` - jobs that read a data folder and run one analysis, plus
  the incremental jobs that keep stored tables current;
* :mod:`adpulse.streaming` - Structured Streaming versions of the running totals.
"""

__version__ = "0.1.0"
