"""cohortlens: cohort analytics over spontaneous vaccine adverse-event reports on Spark.

The package turns three raw tables -- case reports, the vaccines named on each report and
the coded symptom terms of each report -- into the summaries a safety team reads: symptom
frequencies per manufacturer cohort and age band, death and outcome counts, data-quality
audits, signal scores, sketches and streaming views.

Layout:

* ``functions``  -- column expressions (missing markers, ages, dates, flags, percentages).
* ``sources``    -- reading raw tables, typed ingest, CSV and published-result I/O.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (joins, cohorts, counts, top-k).
* ``plans``      -- the named analyses; each takes ``(spark, folder)`` and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the running counts and upserts.
"""

__version__ = "0.1.0"
