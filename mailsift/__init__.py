"""mailsift: Spark jobs that turn raw email archives into a typed mail table and analyse it.

The package is a set of plain functions from DataFrames to lazy DataFrames:

* ``sources`` and ``sinks`` read and write the mail table (Parquet, Avro, JSON lines), the raw
  mail tree (a binary file listing) and the staff-role tables.
* ``functions`` holds column expressions (date handling, addresses, header parsing, words).
* ``operators`` holds the analytics: counts, top-k, joins to roles, text, graph, quality checks.
* ``plans`` composes whole jobs: mail tree to Parquet or Avro, audits, merges, compaction.
* ``streaming`` keeps tables and counts current while message files arrive.
* ``jobs`` runs each job over a folder of tables, one function per job.
"""

__all__ = ["schema"]
