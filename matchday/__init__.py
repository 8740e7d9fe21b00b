"""Football match and odds analytics as Spark DataFrame jobs.

The package turns landed stats-feed and odds-feed tables into conformed
dimensions, adjusted goals, fitted team ratings, match probabilities,
season and cup forecasts, leaderboards and a staking backtest.

Layout:

* ``sources``   readers, landing jobs and writers for the feed tables
* ``functions`` Column expressions (Poisson outcome grid, name folding, lines)
* ``operators`` DataFrame-to-DataFrame building blocks
* ``plans``     complete jobs, one per published query, taking ``(spark, root)``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

from matchday.session import AS_OF, work_dir

__all__ = ["AS_OF", "work_dir"]
