"""tillroll: Spark jobs that turn raw shop landing tables into clean tables and revenue reports.

Layers, from the bottom up:

* ``tillroll.functions``  -- column expressions (text stripping, null tokens, date layouts,
  amount parsing, status mapping).  Pure ``Column -> Column``; everything stays JVM-side.
* ``tillroll.sources``    -- readers for the landing tables and delivered CSV files, atomic
  versioned table writes and report exports.
* ``tillroll.operators``  -- ``DataFrame -> DataFrame`` building blocks: cleaning, joins,
  reports, audits, analytics, approximate summaries and state tables.
* ``tillroll.streaming``  -- Structured Streaming versions of the landing jobs.
* ``tillroll.plans``      -- each named query bound to a folder of input tables:
  ``fn(spark, folder) -> DataFrame``.
"""

__version__ = "0.1.0"
