"""tablekit: DataFrame jobs for everyday data work, written for Spark at scale.

The package turns raw files into tables, statistics and models:

* ``sources``   - declared schemas, typed readers and writers, table checks;
* ``functions`` - Column expressions (dates, text, maths) that stay JVM-side;
* ``operators`` - reusable DataFrame -> DataFrame operators (joins, cleaning,
  statistics, windows, text features, recommendation, machine learning);
* ``plans``     - the end-to-end jobs of each domain, each a function of
  ``(spark, data_dir)`` that reads the raw tables and returns a DataFrame;
* ``streaming`` - incremental loads with Structured Streaming.
"""

__version__ = "0.1.0"
