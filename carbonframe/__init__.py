"""carbonframe: building energy and carbon analytics on Spark DataFrames.

Operators take and return DataFrames and stay lazy: they never read the wall
clock and never collect fact rows to the driver. Every facility is processed
in one job, so a portfolio of any size costs a few scans, not one call per site.

Modules:

- ``sources``: declared schemas, loading and validation, table writes, the
  hourly feed append, upsert merge and quarantine.
- ``functions``: exact decimal arithmetic, calendar helpers, JSON encoding and
  SQL table functions.
- ``operators``: lookups, measures, targets, diagnosis, data quality, demand
  and weather models.
- ``plans``: composite findings, reports, the portfolio review and question
  answering.
- ``streaming``: restartable ingestion and incremental aggregates.
- ``jobs``: one function per job of ``(spark, location)`` that loads the
  tables under ``location`` and runs an operator with its default parameters.
"""

from carbonframe.session import ensure_utc, work_dir

__all__ = ["ensure_utc", "work_dir"]
