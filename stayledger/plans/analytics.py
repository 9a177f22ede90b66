"""Analytics jobs: hot accounts, event lateness, approximate guests and stay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import analytics as ops
from stayledger.plans.lifecycle import VALID_EVENTS_SQL
from stayledger.sources.tables import Tables


def top_folios_by_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred folios with the largest charge totals, ranked, to watch hot accounts."""
    t = Tables(spark, data_dir)
    return ops.top_folios_by_charges(t.desk_event)


TOP_FOLIOS_BY_CHARGES_SQL = f"""
WITH c AS (SELECT folio_id, sum(amount) AS amount, count(*) AS charges
           FROM ({VALID_EVENTS_SQL}) v WHERE kind = 'charge' GROUP BY folio_id),
r AS (SELECT *, row_number() OVER (ORDER BY amount DESC, folio_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, folio_id, CAST(amount AS DECIMAL(28,2)) AS amount,
       charges
FROM r WHERE rank <= 100
"""


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event source: events, late events (over an hour), largest delay and late share."""
    t = Tables(spark, data_dir)
    return ops.event_lateness_profile(t.desk_event)


EVENT_LATENESS_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, source,
                  CAST(floor((epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0)
                       AS BIGINT) AS delay
           FROM desk_event)
SELECT source, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late_events,
       max(delay) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE delay > 3600) AS DOUBLE) / count(*) AS late_share
FROM e GROUP BY source
"""


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folios and estimated distinct guests (with companions) per hotel and arrival month."""
    t = Tables(spark, data_dir)
    return ops.approx_distinct_guests(t.folio)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of billable days per hotel."""
    t = Tables(spark, data_dir)
    return ops.approx_stay_quantiles(t.folio, t.hotel, t.company)
