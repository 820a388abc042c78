"""flightlake: aircraft position analytics on Spark.

Subpackages:

* ``sources``: table readers and writers, landed snapshot documents (validation,
  decoding, archive, duplicates, landing delays).
* ``functions``: column builders shared by all jobs.
* ``operators``: DataFrame-to-DataFrame jobs (silver, gold, reports, traffic and
  track analytics, quality checks, graph components, models).
* ``plans``: layer jobs that write tables (silver and gold rebuilds, refresh,
  incremental merge, legacy harmonization).
* ``streaming``: Structured Streaming ingest and stateful streams.

``catalog`` exposes every job as a function of (session, root folder).
"""

__version__ = "0.1.0"
