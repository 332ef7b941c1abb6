"""hotboard: leaderboards and influence ranking for a live-streaming site, on Spark.

Two families of jobs:

* Heat leaderboards. Crawlers land JSON-lines files of room popularity ("heat").
  Each file joins the one-minute batch in which it arrives; per batch the jobs
  publish the ten hottest categories and, per category, the ten hottest host
  observations (consecutive repeats of a host collapsed).  The same operators
  serve a live Structured Streaming job and a batch replay over history.
* Influence ranking.  Room documents list friends; the friend lists form a
  directed multigraph whose vertices are ranked with fixed-iteration PageRank.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst plans, prunes and codegens all of it.
"""

__version__ = "0.1.0"
