"""tidemark: order surveillance and stream enrichment on Spark.

The package rebuilds a family of exchange-surveillance and enrichment jobs as
Spark DataFrame / SQL / Structured Streaming code:

* ``sources``   decoders for topic records, CSV / colon / comma lines, Parquet
                folders and JDBC dimensions, and declarative table specs;
* ``functions`` column expressions (epoch normalisation, blank checks, signed
                turnover, exact half-away rounding);
* ``operators`` DataFrame -> DataFrame building blocks (deduplication, tumbling
                windows, arrival-order watermarks, the self-trade ratio,
                order/confirmation joins and changelogs, keyed-state rules,
                routing, grouping, iteration);
* ``sinks``     JSON topics, keyed upserts, partition commits, static partition
                inserts and nested Parquet;
* ``streaming`` Structured Streaming forms of the jobs;
* ``plans``     the named jobs and reports, each a function of
                ``(spark, data_dir)`` returning a DataFrame, and their catalog
                (``python -m tidemark list`` / ``run``).
"""

__version__ = "0.1.0"
