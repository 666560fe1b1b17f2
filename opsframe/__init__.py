"""opsframe: DataFrame and Structured Streaming jobs for operational data.

The package is organised by layer:

* ``sources``   -- typed readers and writers (tables, documents, logs, snapshots).
* ``functions`` -- column-expression builders (time, IPv4, log formats, templates).
* ``operators`` -- reusable DataFrame -> DataFrame operators (constraints, edits,
  masking, ordered scans, network matching, inventory).
* ``streaming`` -- Structured Streaming jobs (intake ledger, log shipping,
  metric roll-ups, stateful ban detection).
* ``plans``     -- the end-to-end jobs, each a function ``(spark, root)`` that
  reads the tables under ``root`` and returns a DataFrame.
"""

__version__ = "0.1.0"
