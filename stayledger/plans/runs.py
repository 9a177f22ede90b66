"""Batch runs that change state: checkout, stay extension, receipts, cards,
invoice billing and restaurant orders.

Every run writes into a fresh folder of the shared work area: the changed
rows, complete new snapshots of each table it changes (the current table with
the changed rows merged in by key) and any documents. Inputs are never
overwritten, so a failed run leaves nothing half-done and a retry starts from
the old snapshots. The returned DataFrame is read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import billing, lifecycle, reports
from stayledger.operators import rooms as room_ops
from stayledger.operators import stay_changes as ops
from stayledger.operators.stays import distinct_lines
from stayledger.plans.common import (
    DEFAULT_NOW_SQL,
    THRESHOLD_SQL,
    billable_days_sql,
    now_col,
)
from stayledger.plans.billing import COMPANY_AMOUNT_SQL
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import (
    merge_by_key,
    read_snapshot,
    write_documents,
    write_snapshot,
)
from stayledger.sources.tables import Tables


def _all(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    return df.select(key) if ids is None else ids.select(key)


def checkout_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                 now: dt.datetime | None = None, run_dir: str | None = None) -> DataFrame:
    """Check out the folios in ``ids`` (every folio by default) at ``now``.

    Writes ``folio``, ``folio_line`` and ``room`` snapshots, the changed lines,
    the per-folio result and ``proposed_payment`` (inbound drafts for the
    amounts still due) under the run folder.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.folio, "folio_id", ids)
    run = run_dir or new_run_dir(spark, "checkout_run")
    clock = now_col(now)
    write_snapshot(ops.checkout_lines(t.folio, t.folio_line, t.hotel, t.company, ids, clock),
                   run, "changed_lines")
    lines = read_snapshot(spark, run, "changed_lines")
    write_snapshot(ops.checkout_folios(t.folio, t.hotel, t.company, ids, clock, lines),
                   run, "changed_folios")
    changed = read_snapshot(spark, run, "changed_folios")

    untouched = ops.selected(t.folio, ids).where(F.col("checkout_date").isNull())
    after = changed.unionByName(untouched.select(*t.folio.columns))
    due = ops.amounts_due(after, t.payment)
    due = due.withColumn("amount_due", F.when(F.col("checkout_date").isNotNull(),
                                              F.col("amount_due")))
    write_snapshot(due.select(
        "folio_id", "checkout_date", "duration", "hotel_policy", "amount_untaxed",
        "amount_tax", "amount_balance", "amount_due", "partner_id"), run, "result")
    result = read_snapshot(spark, run, "result")

    write_snapshot(merge_by_key(t.folio, changed, "folio_id"), run, "folio")
    write_snapshot(merge_by_key(t.folio_line, lines, "line_id"), run, "folio_line")
    dirty_ids = changed.select("folio_id")
    write_snapshot(room_ops.mark_rooms_dirty(t.room, t.folio_line, dirty_ids), run, "room")
    write_snapshot(
        result.where(F.col("amount_due").isNotNull()).select(
            "folio_id", "partner_id", F.lit("inbound").alias("payment_type"),
            F.col("amount_due").alias("amount"), F.lit("draft").alias("state")),
        run, "proposed_payment")
    return result.drop("partner_id")


def extend_stay_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                    now: dt.datetime | None = None, run_dir: str | None = None) -> DataFrame:
    """Extend the stays of the folios in ``ids`` (every folio by default) by one day.

    Writes ``folio`` and ``folio_line`` snapshots and the per-folio result.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.folio, "folio_id", ids)
    run = run_dir or new_run_dir(spark, "extend_stay_run")
    changed, lines = ops.extend_stay(t.folio, t.folio_line, t.hotel, t.company, ids,
                                     now_col(now))
    write_snapshot(lines, run, "changed_lines")
    write_snapshot(changed, run, "changed_folios")
    changed = read_snapshot(spark, run, "changed_folios")
    lines = read_snapshot(spark, run, "changed_lines")
    new_folio = merge_by_key(t.folio, changed, "folio_id")
    new_lines = merge_by_key(t.folio_line, lines, "line_id")
    write_snapshot(new_folio, run, "folio")
    write_snapshot(new_lines, run, "folio_line")
    batch = ids.select("folio_id").distinct()
    folio_after = read_snapshot(spark, run, "folio").join(batch, "folio_id", "left_semi")
    # Only the batch's lines are counted, not the whole new line table.
    lines_after = read_snapshot(spark, run, "folio_line").join(
        batch, "folio_id", "left_semi").dropDuplicates(["line_id"])
    per_folio = lines_after.groupBy("folio_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("long").alias("total_qty"))
    out = (folio_after
           .join(per_folio, "folio_id", "left")
           .select("folio_id", "checkout_date", "duration",
                   F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                   F.coalesce("total_qty", F.lit(0)).cast("long").alias("total_qty")))
    write_snapshot(out, run, "result")
    return read_snapshot(spark, run, "result")


def payment_receipt_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                        run_dir: str | None = None) -> DataFrame:
    """Post the payments in ``ids`` (every payment by default) and build their receipts.

    Writes the new ``payment`` snapshot, the receipt rows and one JSON receipt
    document per row under ``receipts/lang=...``.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.payment, "payment_id", ids).distinct()
    run = run_dir or new_run_dir(spark, "payment_receipt_run")
    posted = lifecycle.post_payments(t.payment, ids)
    write_snapshot(posted, run, "payment")
    payment_after = read_snapshot(spark, run, "payment")
    batch = payment_after.join(ids, "payment_id", "left_semi")
    receipts = reports.payment_receipts(batch, t.folio, t.partner, t.company, t.move_line,
                                        all_payments=payment_after)
    write_snapshot(receipts, run, "receipts_table")
    out = read_snapshot(spark, run, "receipts_table")
    write_documents(out, f"{run}/receipts", by="lang")
    return out


def registration_card_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                          run_dir: str | None = None) -> DataFrame:
    """Mark draft folios of ``ids`` (every folio by default) as sent and print their cards.

    Writes the new ``folio`` snapshot, the card rows and one JSON card per
    folio under ``cards/lang=...``.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.folio, "folio_id", ids).distinct()
    run = run_dir or new_run_dir(spark, "registration_card_run")
    new_folio = lifecycle.mark_registration_sent(t.folio, ids)
    write_snapshot(new_folio, run, "folio")
    folio_after = read_snapshot(spark, run, "folio").join(ids, "folio_id", "left_semi")
    cards = reports.registration_cards(folio_after, t.folio_line, t.partner, t.room)
    write_snapshot(cards, run, "cards_table")
    out = read_snapshot(spark, run, "cards_table")
    write_documents(out, f"{run}/cards", by="lang")
    return out


def invoice_driver_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                       run_dir: str | None = None) -> DataFrame:
    """Bill the invoices in ``ids`` (every invoice by default) to their vehicle's driver.

    Writes the new ``invoice`` snapshot; returns every invoice's card.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.invoice, "invoice_id", ids)
    run = run_dir or new_run_dir(spark, "invoice_driver_run")
    write_snapshot(reports.invoice_driver(t.invoice, t.vehicle, ids), run, "invoice")
    invoice_after = read_snapshot(spark, run, "invoice")
    return reports.invoice_cards(invoice_after, t.partner, t.vehicle)


def restaurant_order_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                         run_dir: str | None = None) -> DataFrame:
    """Seed restaurant orders for the folios in ``ids`` (every folio by default).

    Each order is charged to the folio, its guest and the product of its first
    room line; folios without room lines are rejected. Writes ``order`` and
    ``rejected``.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.folio, "folio_id", ids)
    run = run_dir or new_run_dir(spark, "restaurant_order_run")
    f = t.folio.join(ids.select("folio_id").distinct(), "folio_id", "left_semi").select(
        "folio_id", "partner_id")
    theirs = t.folio_line.join(f.select("folio_id"), "folio_id", "left_semi")
    first = reports.first_room_lines(theirs).select(
        "folio_id", F.col("product_id").alias("room_product_id"), F.lit(True).alias("_has"))
    j = f.join(first, "folio_id", "left")
    has = F.coalesce("_has", F.lit(False))
    seeded = j.select(
        "folio_id", "partner_id", F.when(has, F.lit(True)).alias("is_folio"),
        F.when(has, F.col("room_product_id")).alias("room_product_id"),
        F.when(~has, F.lit("no room line")).alias("reject_reason"))
    write_snapshot(seeded, run, "seeded_all")
    out = read_snapshot(spark, run, "seeded_all")
    write_snapshot(out.where(F.col("reject_reason").isNull()), run, "order")
    write_snapshot(out.where(F.col("reject_reason").isNotNull()), run, "rejected")
    return out


def folio_invoice_run(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                      links: DataFrame | None = None, run_dir: str | None = None) -> DataFrame:
    """Invoice the folios in ``ids`` (every folio by default), one draft invoice each.

    Writes the ``invoice`` and ``folio`` snapshots, the new invoices' labelled
    ``invoice_line`` rows, the ``payment_invoice`` links of their payments added
    to the earlier ``links``, and the ``rejected`` folios. A folio is marked as
    invoiced, so a run on these snapshots does not invoice it again.
    """
    t = Tables(spark, data_dir)
    ids = _all(t.folio, "folio_id", ids)
    run = run_dir or new_run_dir(spark, "folio_invoice_run")
    last = t.invoice.agg(F.max("invoice_id")).first()[0] or 0
    write_snapshot(billing.invoice_folios(t.folio, t.folio_line, t.payment, ids, max(last, 0)),
                   run, "result")
    out = read_snapshot(spark, run, "result")
    made = out.where(F.col("reject_reason").isNull())
    new = made.select(
        "invoice_id", "partner_id", "folio_id", "currency", F.lit("draft").alias("state"),
        (F.col("amount_untaxed") + F.col("amount_tax")).cast("decimal(18,2)")
        .alias("amount_total_signed"))
    write_snapshot(t.invoice.unionByName(new, allowMissingColumns=True), run, "invoice")
    numbers = made.select("folio_id", "invoice_id")
    lines = distinct_lines(t.folio_line.join(numbers, "folio_id")).select(
        "invoice_id", "line_id", "seq", "product_id", "name", "qty", "price_unit", "tax_rate")
    write_snapshot(reports.with_line_labels(lines, t.room), run, "invoice_line")
    write_snapshot(billing.link_payments_to_invoices(t.payment, new, links), run, "payment_invoice")
    status = F.when(F.col("_invoice").isNotNull(), "invoiced").otherwise(F.col("invoice_status"))
    folio = t.folio.join(numbers.withColumnRenamed("invoice_id", "_invoice"), "folio_id", "left")
    write_snapshot(folio.withColumn("invoice_status", status).select(*t.folio.columns), run, "folio")
    write_snapshot(out.where(F.col("reject_reason").isNotNull()).select("folio_id", "reject_reason"),
                   run, "rejected")
    return out


CHECKOUT_RUN_SQL = f"""
WITH th AS ({THRESHOLD_SQL}),
l AS (SELECT DISTINCT * FROM folio_line),
f AS (SELECT f.*, th.additional_hours AS h, f.checkout_date IS NOT NULL AS active,
             f.checkout_date IS NOT NULL AND f.invoice_status IS DISTINCT FROM 'invoiced'
               AS redate
      FROM folio f JOIN th USING (folio_id)),
nl AS (SELECT l.folio_id, l.price_unit, l.tax_rate,
              {billable_days_sql(f'coalesce(l.checkin_date, {DEFAULT_NOW_SQL})', DEFAULT_NOW_SQL, 'f.h')}
                AS qty
       FROM l JOIN f USING (folio_id) WHERE f.redate),
ns AS (SELECT folio_id, round(CAST(qty AS DECIMAL(10,0)) * price_unit, 2) AS sub, tax_rate
       FROM nl),
lt AS (SELECT folio_id, sum(sub) AS u, sum(round(sub * coalesce(tax_rate, 0), 2)) AS t
       FROM ns GROUP BY folio_id),
x AS (
  SELECT f.folio_id, f.active,
    CASE WHEN redate THEN {DEFAULT_NOW_SQL} ELSE checkout_date END AS checkout_date,
    CASE WHEN redate THEN {billable_days_sql('checkin_date', DEFAULT_NOW_SQL, 'h')}
         ELSE duration END AS duration,
    CASE WHEN active THEN 'picking' ELSE hotel_policy END AS hotel_policy,
    CAST(CASE WHEN redate THEN coalesce(lt.u, 0) ELSE amount_untaxed END AS DECIMAL(18,2))
      AS amount_untaxed,
    CAST(CASE WHEN redate THEN coalesce(lt.t, 0) ELSE amount_tax END AS DECIMAL(18,2))
      AS amount_tax
  FROM f LEFT JOIN lt USING (folio_id)),
p AS (SELECT folio_id, sum(amount) AS paid FROM payment WHERE folio_id IS NOT NULL
      GROUP BY folio_id),
b AS (SELECT x.*, CAST(amount_untaxed + amount_tax - coalesce(p.paid, 0) AS DECIMAL(18,2))
               AS amount_balance
      FROM x LEFT JOIN p USING (folio_id))
SELECT folio_id, checkout_date, duration, hotel_policy, amount_untaxed, amount_tax,
       amount_balance, CASE WHEN active AND amount_balance > 0 THEN amount_balance END
       AS amount_due
FROM b
"""


EXTEND_STAY_RUN_SQL = f"""
WITH th AS ({THRESHOLD_SQL}),
f AS (SELECT f.*, th.additional_hours AS h,
             f.checkout_date + INTERVAL 86400 SECOND AS new_out
      FROM folio f JOIN th USING (folio_id)),
l AS (SELECT DISTINCT * FROM folio_line),
nl AS (SELECT l.folio_id,
         CASE WHEN f.new_out IS NOT NULL THEN
           {billable_days_sql(f'coalesce(l.checkin_date, {DEFAULT_NOW_SQL})', 'f.new_out', 'f.h')}
         ELSE l.qty END AS qty
       FROM l JOIN f USING (folio_id)),
a AS (SELECT folio_id, count(*) AS lines, sum(qty) AS total_qty FROM nl GROUP BY folio_id)
SELECT f.folio_id, f.new_out AS checkout_date,
       CASE WHEN f.new_out IS NOT NULL THEN
         {billable_days_sql('f.checkin_date', 'f.new_out', 'f.h')} ELSE f.duration END
         AS duration,
       coalesce(a.lines, 0) AS lines, CAST(coalesce(a.total_qty, 0) AS BIGINT) AS total_qty
FROM f LEFT JOIN a USING (folio_id)
"""


PAYMENT_RECEIPT_RUN_SQL = f"""
WITH paid AS (SELECT folio_id, sum(amount) AS s FROM payment WHERE folio_id IS NOT NULL
              GROUP BY folio_id),
b AS (SELECT f.folio_id, f.name AS folio_name, f.amount_untaxed, f.amount_tax,
             CAST(f.amount_untaxed + f.amount_tax - coalesce(paid.s, 0) AS DECIMAL(18,2))
               AS folio_balance
      FROM folio f LEFT JOIN paid USING (folio_id)),
ca AS ({COMPANY_AMOUNT_SQL})
SELECT p.payment_id, c.copy, CASE WHEN p.state = 'draft' THEN 'posted' ELSE p.state END
         AS state,
       p.partner_type, p.payment_type, p.journal, p.payment_date, p.amount, p.currency,
       p.communication, pa.name AS partner_name, pa.street, pa.city, pa.vat, pa.lang,
       b.folio_name, b.amount_untaxed, b.amount_tax, b.folio_balance, ca.company_amount
FROM payment p CROSS JOIN (VALUES ('guest'), ('hotel')) c(copy)
LEFT JOIN partner pa ON pa.partner_id = p.partner_id
LEFT JOIN b ON b.folio_id = p.folio_id
LEFT JOIN ca ON ca.payment_id = p.payment_id
"""


REGISTRATION_CARD_RUN_SQL = """
WITH l AS (SELECT DISTINCT * FROM folio_line WHERE line_type = 'room'),
fl AS (SELECT *, row_number() OVER (PARTITION BY folio_id ORDER BY seq, line_id) AS rn
       FROM l),
r AS (SELECT product_id, arg_min(name, room_id) AS room_name FROM room GROUP BY product_id),
first AS (SELECT fl.folio_id, r.room_name, fl.price_unit AS rate
          FROM fl LEFT JOIN r ON r.product_id = fl.product_id WHERE rn = 1)
SELECT f.folio_id, f.name AS folio_name,
       CASE WHEN f.state = 'draft' THEN 'sent' ELSE f.state END AS state,
       p.name AS guest_name, p.country, p.birthday_date, p.vat, p.street, p.city, p.phone,
       p.email, p.lang, f.notes, first.room_name, first.rate,
       CAST(1 + len(list_distinct(f.companion_ids)) AS INTEGER) AS adults,
       f.checkin_date, f.checkout_date, f.duration AS days
FROM folio f LEFT JOIN partner p ON p.partner_id = f.partner_id
LEFT JOIN first ON first.folio_id = f.folio_id
"""


INVOICE_DRIVER_RUN_SQL = """
SELECT i.invoice_id, v.driver_id AS partner_id, p.name AS customer_name,
       i.amount_total_signed, i.currency, v.name AS vehicle_name, i.number, i.date_invoice,
       i.state,
       CASE WHEN i.state IN ('draft', 'cancel') THEN 'default' WHEN i.state = 'none'
            THEN 'danger' WHEN i.state IN ('proforma', 'proforma2', 'open') THEN 'warning'
            WHEN i.state = 'paid' THEN 'success' END AS state_class
FROM invoice i LEFT JOIN vehicle v ON v.vehicle_id = i.vehicle_id
LEFT JOIN partner p ON p.partner_id = v.driver_id
"""


RESTAURANT_ORDER_RUN_SQL = """
WITH l AS (SELECT DISTINCT * FROM folio_line WHERE line_type = 'room'),
fl AS (SELECT *, row_number() OVER (PARTITION BY folio_id ORDER BY seq, line_id) AS rn
       FROM l)
SELECT f.folio_id, f.partner_id, CASE WHEN fl.folio_id IS NOT NULL THEN true END AS is_folio,
       fl.product_id AS room_product_id,
       CASE WHEN fl.folio_id IS NULL THEN 'no room line' END AS reject_reason
FROM folio f LEFT JOIN fl ON fl.folio_id = f.folio_id AND fl.rn = 1
"""


FOLIO_INVOICE_RUN_SQL = """
WITH l AS (SELECT DISTINCT * FROM folio_line),
s AS (SELECT folio_id, round(CAST(qty AS DECIMAL(10,0)) * price_unit, 2) AS sub, tax_rate FROM l),
a AS (SELECT folio_id, count(*) AS lines, sum(sub) AS u,
             sum(round(sub * coalesce(tax_rate, 0), 2)) AS t FROM s GROUP BY folio_id),
p AS (SELECT folio_id, count(*) AS n FROM payment WHERE folio_id IS NOT NULL GROUP BY folio_id),
b AS (SELECT f.folio_id, f.partner_id, f.currency, a.lines, a.u, a.t, coalesce(p.n, 0) AS n,
             CASE WHEN f.invoice_status IS DISTINCT FROM 'to invoice' THEN 'not to invoice'
                  WHEN a.lines IS NULL THEN 'no lines' END AS why
      FROM folio f LEFT JOIN a USING (folio_id) LEFT JOIN p USING (folio_id))
SELECT folio_id,
       CASE WHEN why IS NULL THEN folio_id + (SELECT greatest(coalesce(max(invoice_id), 0), 0)
                                              FROM invoice) END AS invoice_id,
       CASE WHEN why IS NULL THEN partner_id END AS partner_id,
       CASE WHEN why IS NULL THEN currency END AS currency,
       CASE WHEN why IS NULL THEN lines END AS lines,
       CASE WHEN why IS NULL THEN CAST(coalesce(u, 0) AS DECIMAL(18,2)) END AS amount_untaxed,
       CASE WHEN why IS NULL THEN CAST(coalesce(t, 0) AS DECIMAL(18,2)) END AS amount_tax,
       CASE WHEN why IS NULL THEN n END AS payments, why AS reject_reason
FROM b
"""
