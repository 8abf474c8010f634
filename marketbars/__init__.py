"""Spark-native analytics for one-minute market price bars.

The package cleans raw bar feeds, resolves repeated and restated bars, rolls
prices up by minute, hour, day and sliding window, profiles price and volume by
calendar position, raises threshold, change, trend and sequence-pattern alerts,
and moves bars between files, message topics, key-value hashes, search indexes
and relational tables. Every analytic is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans it and the same code serves
one series or a hundred thousand.

Layout:

- ``functions``: column expressions shared by all operators (truncation, exact
  means, calendar labels, validity tests).
- ``sources``: readers and parsers for bar tables, feed lines, hash snapshots
  and search documents.
- ``operators``: batch analytics over bar tables.
- ``sinks``: writers for files, topics, hashes, search indexes and tables.
- ``plans``: end-to-end jobs with their own entry points.
- ``streaming``: Structured Streaming forms of the rollups and alerts.
"""

from marketbars.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
