"""revlens: Spark jobs for a local-business review site.

The package turns a raw ``::``-delimited dump and typed Parquet extracts of
businesses, reviews and reviewers into counts, rankings, lookups, audits and
maintained tables.  Every job is a Spark DataFrame plan: scans, filters,
aggregations, joins and windows that Catalyst optimises and Spark distributes.

Layout:

* ``sources``    -- table readers, the dump parser, text sinks, shared work folders
* ``functions``  -- column expressions (id cleaning, words, categories, numbers)
* ``operators``  -- reusable DataFrame operators (latest row per key, ranking,
                    sketches, connected components, tagging)
* ``plans``      -- the queries, as DataFrame -> DataFrame functions
* ``streaming``  -- Structured Streaming versions of the review and dump jobs
* ``jobs``       -- runnable jobs taking (spark, data_dir) that read the tables,
                    run a plan, write what the job must write and return the result
"""

__all__ = ["session"]
