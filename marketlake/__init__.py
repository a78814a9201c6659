"""marketlake: daily crypto market snapshots as Spark jobs.

Raw provider pages land as Bronze JSON envelopes, are cleaned and gated into Silver,
modelled as a Gold star schema (one price fact, four dimensions), loaded
incrementally into a warehouse of catalog tables, and answered by dashboard queries.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so one code path serves a single day or a multi-year backfill.
"""

__version__ = "0.1.0"
