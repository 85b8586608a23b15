"""Jobs: read a data folder, run one analysis, return its DataFrame.

A data folder holds the tables as ``<name>.parquet`` (a file or a folder of
files).  Batch jobs are in :mod:`adpulse.plans.jobs`; jobs that keep a stored
table current batch by batch are in :mod:`adpulse.plans.incremental`.
"""
