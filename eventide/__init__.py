"""eventide: per-user event sessionization and stream enrichment on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
readers for the landed inputs (``sources``), column functions
(``functions``), writers (``sinks``), Structured Streaming jobs
(``streaming``) and named batch jobs over a folder of tables (``plans``).
"""

__version__ = "0.1.0"
