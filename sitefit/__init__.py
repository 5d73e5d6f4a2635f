"""sitefit: build, enrich and explore large tables of entities that have websites, on Spark.

The package is organised by role:

* ``functions``  -- Column expressions (stripping, URL keys, label rules) and the
  small per-row Python helpers Spark has no built-in for (HTML parsing, URL resolution).
* ``sources``    -- reading the stored tables, parsing delivered CSV bodies, CSV and
  versioned Parquet sinks.
* ``operators``  -- DataFrame -> DataFrame steps, usable with ``df.transform``.
* ``plans``      -- end-to-end jobs of the form ``job(spark, root)`` reading the tables
  under ``root``.
* ``streaming``  -- Structured Streaming jobs for incremental ingest and live counts.
"""

__all__ = ["config"]
