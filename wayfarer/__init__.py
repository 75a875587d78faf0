"""Travel-destination analytics on Spark.

The package turns flight schedules and statuses, weather forecasts, a place
hierarchy with population series and points of interest into a maintained
table of vacation destinations, then filters that table, builds a model
prompt from the best candidates and records one notification per run.

Layout:

* ``sources``   reading source tables, staged repository files and the
                versioned tables the jobs write;
* ``functions`` reusable column expressions;
* ``operators`` reusable DataFrame operators (aggregates, one-row-per-key,
                upsert, schema evolution, hierarchy closure, sketches);
* ``plans``     the datasets of the pipeline, composed from the above, and
                ``plans.jobs`` with one ``(spark, source_dir)`` job per query;
* ``streaming`` incremental versions of the per-key aggregates.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
