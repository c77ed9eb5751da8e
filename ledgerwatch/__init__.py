"""ledgerwatch: transaction reconciliation and compliance monitoring on Spark.

The package loads an account register, a transaction ledger and an FX rate
feed; checks them for data-quality problems; quarantines bad ledger rows with a
reason; converts amounts to US dollars; scores every account with an
explainable review priority; detects bursts of sub-threshold payments
("structuring"); and publishes the results as SQL-queryable tables and flat
exports.  Every operator takes and returns lazy DataFrames built from native
Spark expressions, so Catalyst plans the whole job.

Layout:

* ``functions``  column helpers: exact money arithmetic, list membership, time.
* ``sources``    declared schemas, loaders that bind by name, CSV sinks,
                 synthetic sources.
* ``operators``  checks, quarantine, enrichment, scoring, structuring, reports.
* ``plans``      end-to-end jobs and the query catalogue.
* ``streaming``  the same logic driven by arriving ledger files.
"""

__version__ = "0.1.0"
