"""tributary: move event data between message topics and lake tables with Spark.

* ``sources``   — topics (Kafka or captured logs), partition-directory scans, literal rows.
* ``functions`` — column functions: payload text, JSON decode/encode, UTC time parts, dates, measures.
* ``operators`` — DataFrame operators: relational steps, table writes, UPDATE/MERGE logic,
  message audits and the versioned-table store.
* ``plans``     — jobs: bronze ingest, incremental export, review tables, the category report,
  version history and maintenance.
* ``streaming`` — Structured Streaming ingest and deduplication.
"""
