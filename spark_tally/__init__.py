"""Batch and streaming analytics on Spark for wide survey tables and text collections.

The library is a set of plain functions from DataFrame to DataFrame (or Column to
Column) that compose with ``df.transform``.  Every operator is built from Spark's own
expressions, so Catalyst can push filters into the scan, prune columns and keep the
work inside whole-stage code generation.

Subpackages:

* ``functions``  -- Column expressions: labels, column classification, text splitting.
* ``operators``  -- DataFrame operators: group totals, revisions, shares, word counts.
* ``sources``    -- Readers and writers: CSV, text folders, tuple-formatted text sinks.
* ``plans``      -- Composed jobs, each reading a folder of tables.
* ``streaming``  -- Structured Streaming jobs with restartable progress.
"""

__version__ = "0.1.0"
