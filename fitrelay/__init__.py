"""Latest-state reports from relational history, synced incrementally to a receiver.

The package builds a per-employee occupational-health fitness report from
eleven relational tables and delivers it to a downstream system in small,
acknowledged batches.  Everything is expressed as Spark DataFrame plans:

* ``fitrelay.sources``   - declared-schema scans, snapshot store, run history,
  CSV export and audit tables.
* ``fitrelay.functions`` - column expressions (date text, time zones, text
  folding, JSON fingerprints).
* ``fitrelay.operators`` - reusable DataFrame operators (latest per key, as-of
  backfill, distinct label lists, positions, change detection, delivery).
* ``fitrelay.plans``     - the fitness report and the sync cycle built from them.
* ``fitrelay.streaming`` - Structured Streaming jobs over receiver answers and
  arriving report extracts.
* ``fitrelay.jobs``      - ready-to-run jobs taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
