"""kontor: ERP analytics on Apache Spark.

Master data, purchasing and sales documents live as Parquet tables. The
package turns them into reports, KPIs, lists, exports, validation results and
set-based bulk changes, each written as a DataFrame function so that Catalyst
plans the work and executors run it.
"""

__version__ = "0.1.0"
