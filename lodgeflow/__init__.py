"""lodgeflow: clean, upsert and audit raw short-term-rental exports with Spark.

The library turns raw headered CSV exports (listings, calendar, reviews) into
keyed, curated Parquet tables and audits the result against the raw input.
Everything is expressed with the DataFrame API so Catalyst plans the work:

* ``lodgeflow.functions`` - column expressions (text normalisation, money parsing).
* ``lodgeflow.operators`` - DataFrame -> DataFrame operators (row filters, key
  reduction, upsert, quality checks, profiles).
* ``lodgeflow.sources``   - CSV raw zone, versioned Parquet tables, catalog.
* ``lodgeflow.plans``     - dataset specs and the batch jobs built from them.
* ``lodgeflow.streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
