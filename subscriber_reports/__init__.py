"""Subscriber reporting on Apache Spark.

Daily active-subscriber reports, register refreshes, usage and top-up
reports, CRM XML ingestion, parameterised SQL report files, JDBC reads and
writes, and streaming variants of the same jobs, all written as plain
functions over Spark DataFrames.

Layout:

- ``functions``: column expressions (date texts, phone numbers, services).
- ``sources``: readers for the raw tables, XML files, SQL files and JDBC.
- ``operators``: reusable DataFrame-to-DataFrame building blocks.
- ``plans``: one function per report; each takes ``(spark, folder)`` and
  reads the tables it needs from ``folder``.
- ``sinks``: report targets (append, reload, upsert, versioned tables).
- ``jobs``: restartable batch jobs that write targets.
- ``streaming``: Structured Streaming jobs over the usage and change feeds.
"""

__all__ = ["session"]
