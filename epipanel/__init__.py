"""epipanel: Spark-native building blocks for entity-by-day epidemic panels.

The package turns raw regional feeds (county, jurisdiction and country
counters, hospital gauges, vaccination counts, population web pages) into one
clean long table keyed by ``(type, name, date)`` and derives rolling changes,
rolling means, per-capita rates and a set of reports from it.

Layout:

* ``functions``  -- ``Column -> Column`` cleaners (names, dates, codes, numbers).
* ``sources``    -- table readers with declared schemas, CSV sink/scan, HTML tables.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` steps (reshape, gap fill,
  series windows, first/latest row per key, isotonic repair).
* ``plans``      -- the datasets and reports, each a job ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the keyed feed tables.
"""

__version__ = "0.1.0"
