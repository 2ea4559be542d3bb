"""Listings warehouse on Spark.

Turns raw property-listing records into a checked star schema and answers market
questions over it.  Every step is a DataFrame transformation built from Spark's
own operators, so the same code runs on a laptop and on a cluster:

* ``immolake.functions``  -- column expressions: number/date parsing, text
  normalisation, derived features.
* ``immolake.operators``  -- DataFrame operators: cleaning, dimensional
  modelling, data-quality checks, measures, reports, profiling, sketches,
  similarity and learned estimates.
* ``immolake.sources``    -- readers and writers: delivered CSV feeds, layer
  tables, JDBC.
* ``immolake.plans``      -- the pipelines composed from the operators and the
  runnable jobs, one per question.
* ``immolake.streaming``  -- the continuous forms of ingestion and cleaning.
"""

from immolake.config import ListingRules

__all__ = ["ListingRules"]
