"""auditlake: change-history analytics for issue trackers on Spark.

Given the current state of the records in an issue tracker and their audit
log, auditlake rebuilds each record's state at creation, flattens and redacts
the log, scopes the data by the project hierarchy, and keeps an as-of
snapshot of every record for every day, loaded incrementally.  Everything is
expressed with the DataFrame API so that Catalyst plans it and the work is
spread over the cluster.

Layout:

* ``sources``   -- declared schemas, source readers and target tables.
* ``functions`` -- column expressions (id parsing, display names, base64...).
* ``operators`` -- reusable DataFrame operators (change log, rewind,
  hierarchy, as-of state, timelines, graph clustering).
* ``plans``     -- end-to-end jobs and reports built from the operators.
* ``streaming`` -- Structured Streaming variants of the exports.
* ``jobs``      -- one function per job taking ``(spark, location)``.
"""

__version__ = "0.1.0"
