"""Help-desk analytics on Spark.

The package turns raw help-desk exports (agents, team history, customers,
tickets and ticket comments) into typed staging views, a type-2 agent
dimension and support marts, and runs SLA and agent reports, data-quality
checks, streaming maintenance jobs and MLlib ticket classifiers on them.

Layout:

* ``sources``   -- declared schemas, reading, writing and publishing tables
* ``functions`` -- column expressions shared by many jobs (rounding, week
  labels, surrogate keys, business rules)
* ``operators`` -- DataFrame-to-DataFrame building blocks: staging, marts,
  reports, checks, statistics, features, models and evaluation
* ``plans``     -- runnable jobs that read tables from a folder and combine
  operators into the named results
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.2.0"
