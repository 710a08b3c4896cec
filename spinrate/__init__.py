"""Rolling listening-engagement counters and Wilson scores on Spark.

From daily counts of plays, skips, likes, dislikes and shares the package
keeps day, trailing-week and trailing-month counters per listener, rolls
them up into per station-track totals and active-listener counts, and
scores every row with the Wilson lower confidence bound of weighted
positive and negative evidence.

Subpackages:

* ``functions`` - column expressions (Wilson bound, exact weighted sums, UTC dates);
* ``operators`` - DataFrame -> DataFrame building blocks;
* ``plans`` - the daily run, its change-set variant, backfill and resume;
* ``sources`` - Parquet, catalog, JDBC and snapshot I/O;
* ``streaming`` - Structured Streaming jobs over the raw event feed and facts;
* ``jobs`` - ready-to-run jobs over a folder of tables.
"""

__version__ = "0.1.0"
