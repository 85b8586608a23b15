"""Structured Streaming versions of the running totals.

Each job reads the ad log (or the snapshot) as a stream of files, keeps its
aggregate in Spark's state store, and publishes the current result table after
every micro-batch.  A restart with the same checkpoint folder resumes from the
last committed micro-batch, so no row is lost or counted twice.
"""
