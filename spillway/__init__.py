"""spillway: ingestion, cleaning, loading and analytics jobs on Spark.

The library is organised by concern:

- ``sources``   readers for raw files, stages, topics, databases and APIs
- ``sinks``     writers with replace, append, atomic and snapshot semantics
- ``functions`` column expressions (JSON, text, numbers, dates, user functions)
- ``operators`` DataFrame -> DataFrame building blocks (flatten, validate,
  upsert, reconcile, KPIs, sampling ...)
- ``streaming`` Structured Streaming jobs built from the same operators
- ``plans``     the end-to-end jobs of each domain (weather, marketing,
  orders, profiles, ticks, migration, warehouse, lake)

Every job is declared with the DataFrame/SQL API so that Catalyst prunes
columns, pushes filters into scans and picks join strategies at run time.
"""

__version__ = "0.1.0"
