"""Ready-made reports and jobs; each takes ``(spark, base_dir)`` and returns a DataFrame.

* ``reports`` - cleaning outputs, activity and score reports
* ``quality`` - inspection and data-quality audits
* ``files`` - dropped engagement files and profile snapshots
* ``behaviour`` - time-based and audience reports
* ``models`` - sketches, graph analytics and learned models
* ``publishing`` - CSV, Parquet, partitioned and catalog outputs
* ``streams`` - Structured Streaming jobs
* ``ingestion`` - restartable file ingestion and the incrementally kept report

Where a report's result can be stated in SQL, the statement sits beside it
as a constant named ``<REPORT>_SQL`` (DuckDB dialect, over the raw tables).
"""
