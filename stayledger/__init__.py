"""stayledger: hotel front-desk and billing rules as Spark DataFrame jobs.

Every rule of a hotel chain's lodging and billing system (billable nights, room
availability and double bookings, folio balances, bulk checkouts and stay
extensions, room housekeeping status, receipts and registration cards) is
expressed as a function from DataFrames to a DataFrame, so that one plan runs
over every folio, room and payment of the chain at once.

Layout:

- ``sources``: table readers with declared schemas, CSV import formats, raw
  event files and document sinks.
- ``functions``: column expressions (billable days, interval overlap, time-zone
  shifts, money rounding and display, event validation).
- ``operators``: ``DataFrame -> DataFrame`` rules, grouped by domain.
- ``plans``: runnable jobs of ``(spark, data_dir)`` that read the tables, apply
  operators and, for state changes, write new snapshots.
- ``streaming``: Structured Streaming jobs over the front-desk event feed.
"""

__version__ = "0.1.0"
