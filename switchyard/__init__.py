"""switchyard: subscriber, billing and fraud-call analytics on Apache Spark.

The package is layered the way a data team runs the pipeline:

* ``functions`` - column expressions (parsing, validation, name rules);
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (cleaning,
  row constraints, profiling, keyed upserts, graph components);
* ``sources`` - readers and writers (CSV, JSON Lines, Parquet, ZIP archives,
  catalog tables);
* ``plans`` - the telecom jobs: bronze, silver and gold layers, ad-hoc SQL
  reports, fraud reports and the churn model;
* ``streaming`` - Structured Streaming ingest and continuously maintained
  fraud reports.

Every job is a lazy Spark plan; nothing collects table rows to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
