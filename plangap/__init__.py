"""plangap: facility emissions and pollution-prevention (P2) reporting on Spark.

The package cleans raw emissions reports and registry search pages, resolves
facility identity by stable ID, links registry records by ID with a
normalised-name fallback, reshapes wide gas measures into facts, computes
three-year trends with an unreliable-baseline flag, and produces the
summaries, dashboard measures, report rows and data-quality audits that show
which large emitters have no documented P2 plan.

Layout:

* ``functions``  - column expressions (parsing, name keys, flags, formats)
* ``sources``    - readers, writers and the versioned table store
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - whole jobs and one ``(spark, input_dir)`` function per query
* ``streaming``  - incremental ingest of landed registry pages
"""

__version__ = "0.1.0"
