"""Jobs over the folio lifecycle: allowed actions, edit locks, seeded payments,
forbidden reopenings and delete blockers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import lifecycle as ops
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables
from pyspark.sql import functions as F

# Valid front-desk events, one row per event_id, in SQL (for statements of results).
VALID_EVENTS_SQL = """
SELECT * EXCLUDE (kind, k), k AS kind FROM (
  SELECT DISTINCT ON (event_id) *, lower(trim(kind)) AS k FROM desk_event) e
WHERE (k IN ('charge', 'payment') AND folio_id IS NOT NULL AND amount IS NOT NULL)
   OR (k = 'room_status' AND room_id IS NOT NULL
       AND status IN ('available', 'occupied', 'dirty'))
   OR (k = 'state' AND folio_id IS NOT NULL
       AND status IN ('draft', 'sent', 'sale', 'done', 'cancel'))
"""


def folio_action_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which front-desk actions each folio allows."""
    t = Tables(spark, data_dir)
    return ops.folio_action_flags(t.folio)


FOLIO_ACTION_FLAGS_SQL = """
WITH f AS (
  SELECT folio_id, coalesce(state IN ('cancel', 'done'), false) AS closed,
         coalesce(invoice_status = 'invoiced', false) AS inv,
         coalesce(hotel_policy = 'picking', false) AS out,
         coalesce(state = 'draft', false) AS draft
  FROM folio)
SELECT folio_id, draft AS can_print, NOT (closed OR inv) AS can_pay,
       NOT ((closed OR inv) AND out) AS can_order, NOT ((closed OR inv) AND out) AS can_extend,
       NOT ((closed OR inv) AND out) AS can_recompute,
       NOT (closed OR draft OR out) AS can_checkout
FROM f
"""


def folio_edit_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parts of each folio may still be edited in its state."""
    t = Tables(spark, data_dir)
    return ops.folio_edit_locks(t.folio)


FOLIO_EDIT_LOCKS_SQL = """
SELECT folio_id, state, coalesce(state IN ('draft', 'sent'), false) AS companions_editable,
       coalesce(state IN ('draft', 'sent'), false) AS payments_editable,
       coalesce(state IN ('cancel', 'done'), false) AS lines_locked
FROM folio
"""


def draft_payments(spark: SparkSession, data_dir: str,
                   ids: DataFrame | None = None) -> DataFrame:
    """Seed draft payments for the folios in ``ids`` (every folio by default).

    Writes the seeded drafts and the rejected folios to a fresh run folder and
    returns both, as written.
    """
    t = Tables(spark, data_dir)
    ids = t.folio.select("folio_id") if ids is None else ids
    run = new_run_dir(spark, "draft_payments")
    seeded = ops.draft_payments(t.folio, ids)
    write_snapshot(seeded, run, "seeded_all")
    all_rows = read_snapshot(spark, run, "seeded_all")
    write_snapshot(all_rows.where(F.col("reject_reason").isNull()), run, "draft_payment")
    write_snapshot(all_rows.where(F.col("reject_reason").isNotNull()), run, "rejected")
    return all_rows


DRAFT_PAYMENTS_SQL = """
SELECT folio_id, partner_id,
       CASE WHEN partner_id IS NOT NULL THEN 'inbound' END AS payment_type,
       CAST(NULL AS DECIMAL(18,2)) AS amount,
       CASE WHEN partner_id IS NOT NULL THEN 'draft' END AS state,
       CASE WHEN partner_id IS NULL THEN 'no guest' END AS reject_reason
FROM folio
"""


def reopen_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """State changes that set a cancelled folio back to draft."""
    t = Tables(spark, data_dir)
    return ops.reopen_violations(t.desk_event)


REOPEN_VIOLATIONS_SQL = f"""
WITH s AS (SELECT folio_id, event_id, event_ts, status FROM ({VALID_EVENTS_SQL}) v
           WHERE kind = 'state'),
o AS (SELECT *, lag(event_id) OVER w AS prev_event_id, lag(event_ts) OVER w AS prev_event_ts,
             lag(status) OVER w AS prev_status
      FROM s WINDOW w AS (PARTITION BY folio_id ORDER BY event_ts, event_id))
SELECT folio_id, event_id, event_ts, prev_event_id, prev_event_ts FROM o
WHERE status = 'draft' AND prev_status = 'cancel'
"""


def delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folios and vehicles that payments or invoices still refer to."""
    t = Tables(spark, data_dir)
    return ops.delete_blockers(t.folio, t.payment, t.vehicle, t.invoice)


DELETE_BLOCKERS_SQL = """
SELECT 'folio' AS kind, f.folio_id AS id, count(p.payment_id) AS "references",
       count(p.payment_id) = 0 AS deletable
FROM folio f LEFT JOIN payment p ON p.folio_id = f.folio_id GROUP BY f.folio_id
UNION ALL
SELECT 'vehicle', v.vehicle_id, count(i.invoice_id), count(i.invoice_id) = 0
FROM vehicle v LEFT JOIN invoice i ON i.vehicle_id = v.vehicle_id GROUP BY v.vehicle_id
"""


def duplicate_folios_run(spark: SparkSession, data_dir: str, id_map: DataFrame,
                         run_dir: str | None = None) -> DataFrame:
    """Copy the folios of ``id_map`` (folio_id -> unused new_folio_id) as drafts.

    Writes the copies and the new ``folio`` snapshot (the current folios plus
    the copies appended); source folios are unchanged. Returns the copies.
    """
    t = Tables(spark, data_dir)
    run = run_dir or new_run_dir(spark, "duplicate_folios")
    write_snapshot(ops.duplicate_folios(t.folio, id_map), run, "copies")
    copies = read_snapshot(spark, run, "copies")
    write_snapshot(t.folio.unionByName(copies.drop("source_folio_id")), run, "folio")
    return copies.select(
        "folio_id", "source_folio_id", "partner_id", "hotel_id", "checkin_date",
        "checkout_date", "notes", "companion_ids", "state", "amount_untaxed", "amount_tax",
        "name")


def settlement_due(spark: SparkSession, data_dir: str,
                   ids: DataFrame | None = None) -> DataFrame:
    """Inbound payments to propose to the guests of folios (every folio by default)
    whose balance is above 0."""
    t = Tables(spark, data_dir)
    ids = t.folio.select("folio_id") if ids is None else ids
    return ops.settlement_due(t.folio, t.payment, ids)


SETTLEMENT_DUE_SQL = """
WITH p AS (SELECT folio_id, sum(amount) AS s FROM payment WHERE folio_id IS NOT NULL
           GROUP BY folio_id),
b AS (SELECT f.folio_id, f.partner_id,
             CAST(f.amount_untaxed + f.amount_tax - coalesce(p.s, 0) AS DECIMAL(18,2)) AS bal
      FROM folio f LEFT JOIN p USING (folio_id))
SELECT folio_id, partner_id, 'inbound' AS payment_type, bal AS amount, 'draft' AS state
FROM b WHERE bal > 0
"""


def adult_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults of every folio: the guest plus each distinct companion."""
    return ops.adult_count(Tables(spark, data_dir).folio)


ADULT_COUNT_SQL = """
SELECT folio_id, CAST(1 + coalesce(len(list_distinct(companion_ids)), 0) AS INTEGER) AS adults
FROM folio
"""
