"""carril: Spark-native incremental warehouse loads and sales-funnel analytics.

The package is organised as plain DataFrame-to-DataFrame functions:

* ``carril.sources``   reading the raw feeds, staging files, writing tables and load logs;
* ``carril.functions`` column-level cleansing rules (tax ids, dates, codes);
* ``carril.operators`` generic relational building blocks (joins, windows, history,
  funnel linkage, data-quality checks, catalog queries);
* ``carril.plans``     the insurance jobs that compose them over the raw tables;
* ``carril.streaming`` Structured Streaming versions of file ingestion and change feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
