"""tablewatch: table-volume monitoring, rule profiling and windowed extracts on Spark.

Every transformation takes and returns DataFrames or Columns and is built from
Spark's own operators, so Catalyst plans the scans, shuffles and joins.  Only
the functions in ``tablewatch.sources.catalog`` and ``tablewatch.plans`` write.
Run dates are explicit parameters (``as_of``), never read from the clock inside
a query, so any past report can be rebuilt.
"""

__version__ = "0.1.0"
