"""riskloom: transaction risk analytics as Spark DataFrame jobs.

The package validates and quarantines card transactions, builds point-in-time
account features, publishes reproducible Parquet datasets with lineage, trains
and evaluates classifiers on chronological splits, scores and explains
transactions, and derives alert queues, review audit trails and dashboards.

Layout:

* ``riskloom.sources``   - typed readers and writers for the raw tables.
* ``riskloom.functions`` - reusable Column expressions (bands, JSON, hashing).
* ``riskloom.operators`` - DataFrame -> DataFrame operators.
* ``riskloom.plans``     - whole jobs and the ``(spark, tables_dir)`` queries.
* ``riskloom.streaming`` - Structured Streaming versions of the write paths.
"""

__version__ = "0.1.0"
