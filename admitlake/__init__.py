"""admitlake: Spark jobs for self-reported graduate admissions results.

The package turns landed result pages and exported record files into a typed
``applicants`` table, standardizes program and university names against
hand-kept dictionaries, loads new results incrementally without duplicates and
computes the admissions reports, all as DataFrame-to-DataFrame operators.

Layout:

* ``functions``  -- column expressions (text cleanup, exact rounding, ids, similarity)
* ``sources``    -- readers and writers (tables, dictionaries, record files, page archives)
* ``operators``  -- the data work itself (reports, extraction, standardization, ingestion)
* ``plans``      -- runnable jobs ``(spark, folder) -> DataFrame`` wiring sources to operators
* ``streaming``  -- the continuous refresh over landed pages
"""

__version__ = "0.1.0"
