"""orderlake: a bronze, silver and gold data lake for marketplace order analytics on Spark.

Raw exports (orders, customers, payments, order lines, products, sellers and a category
translation collection) land in a bronze layer, are joined into one wide silver Parquet
table, and are served through SQL views and a published gold table.

Subpackages:

* ``sources``   -- readers: Parquet tables, CSV, JDBC, document collections, the manifest copy.
* ``sinks``     -- writers: Parquet datasets, relational tables, published external tables.
* ``functions`` -- column expressions: timestamp parsing and formatting, delivery days.
* ``operators`` -- DataFrame operators: left-join chain with skew handling, column clean-up.
* ``plans``     -- the jobs: silver build, reports, views and gold, the full refresh.
* ``streaming`` -- incremental versions of the silver build and the bronze landing copy.

Modules ``jobs`` (ready-to-run ``(spark, tables_dir)`` jobs), ``session`` (settings and the
shared folder) and ``schemas`` (source table schemas) sit at the top level.
"""

__version__ = "0.1.0"
