"""civicflow: Spark jobs for loading, replicating and monitoring city service-request data.

The package is organised by role:

* ``functions``  -- column expressions (parsing, coercion, lookups) that stay inside whole-stage codegen.
* ``sources``    -- table readers, the raw CSV scan, the replica JSON format and the snapshot store jobs commit to.
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, merging, replica diffing, anomaly rules,
  metric ranges, alert states).
* ``plans``      -- whole jobs that combine operators and commit results (ingest, sync, anomaly detection).
* ``streaming``  -- Structured Streaming versions of the ingest, monitoring and metric jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
