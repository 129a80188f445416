"""quarry: Spark jobs that clean and explore raw analytical tables.

The library is organised in layers:

* ``quarry.sources``   – declared schemas, table readers and writers, CSV files,
  staging tables, saved queries and stored JSON service responses.
* ``quarry.functions`` – ``Column -> Column`` helpers (number parsing, safe
  ratios, address parts, timestamps, ISO durations, words).
* ``quarry.operators`` – ``DataFrame -> DataFrame`` building blocks (cleaning,
  windows, ranking, baskets, statistics, term counts).
* ``quarry.plans``     – end-to-end analyses of the epidemic panel, property
  sales, films, store sales and the video catalog; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``quarry.streaming`` – incremental ingestion with Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
