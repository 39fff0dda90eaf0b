"""shelfwise: catalog-review prioritisation, market analytics and stored-crawl
extraction as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- reading the input tables and writing or loading tables
                   (bulk CSV load, insert, upsert, dated snapshots, URL ledgers).
* ``functions`` -- column expressions and the small per-page HTML helpers.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables, each taking
                   ``(spark, root)`` and returning a DataFrame.
* ``streaming`` -- the same results maintained incrementally from streams.
"""

__version__ = "0.1.0"
