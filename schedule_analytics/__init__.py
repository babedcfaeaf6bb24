"""Schedule analytics on Spark.

Turns published daily agenda pages into a meetings fact table, aligns the
meetings with a business calendar and builds workload marts, dashboard
indicators and a title-similarity map, all as Spark DataFrame jobs.

Subpackages:

* ``sources``   - readers and writers for the stored tables and CSV marts.
* ``functions`` - ``Column -> Column`` expressions (clock parsing, rounding,
  formatting) that stay inside Spark's generated code.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - named jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the ingest and daily totals.
"""

from schedule_analytics.settings import JobSettings

__all__ = ["JobSettings"]
