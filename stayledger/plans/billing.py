"""Jobs over folio money: payments, balances, totals, ledgers and receivables.

``*_SQL`` constants state each result in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import billing as ops
from stayledger.plans.common import THRESHOLD_SQL, billable_days_sql
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables

# Payments total per folio, and the stored total per folio, in SQL.
_PAID_SQL = """
SELECT folio_id, count(*) AS payment_count, sum(amount) AS amount_payments
FROM payment WHERE folio_id IS NOT NULL GROUP BY folio_id
"""

_BALANCE_SQL = f"""
SELECT f.*, CAST(f.amount_untaxed + f.amount_tax AS DECIMAL(18,2)) AS amount_total,
       CAST(coalesce(p.amount_payments, 0) AS DECIMAL(18,2)) AS amount_payments,
       CAST(f.amount_untaxed + f.amount_tax - coalesce(p.amount_payments, 0)
            AS DECIMAL(18,2)) AS amount_balance
FROM folio f LEFT JOIN ({_PAID_SQL}) p USING (folio_id)
"""

_LINE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT line_id, folio_id, qty, price_unit, tax_rate FROM folio_line),
s AS (SELECT folio_id, round(CAST(qty AS DECIMAL(10,0)) * price_unit, 2) AS sub, tax_rate
      FROM l)
SELECT folio_id, count(*) AS lines, sum(sub) AS lines_untaxed,
       sum(round(sub * coalesce(tax_rate, 0), 2)) AS lines_tax
FROM s GROUP BY folio_id
"""


def owing_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every folio that still owes money, with its payments total and balance."""
    t = Tables(spark, data_dir)
    return ops.owing_folios(t.folio, t.payment)


OWING_FOLIOS_SQL = f"""
SELECT folio_id, name, partner_id, amount_untaxed, amount_tax, amount_payments,
       amount_balance
FROM ({_BALANCE_SQL}) b WHERE amount_balance > 0
"""


def folio_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and total of the payments registered against every folio."""
    t = Tables(spark, data_dir)
    return ops.folio_payments(t.folio, t.payment)


FOLIO_PAYMENTS_SQL = f"""
SELECT f.folio_id, coalesce(p.payment_count, 0) AS payment_count,
       CAST(coalesce(p.amount_payments, 0) AS DECIMAL(18,2)) AS amount_payments
FROM folio f LEFT JOIN ({_PAID_SQL}) p USING (folio_id)
"""


def folio_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored total, payments and balance of every folio."""
    t = Tables(spark, data_dir)
    return ops.folio_balance(t.folio, t.payment)


FOLIO_BALANCE_SQL = f"""
SELECT folio_id, amount_total, amount_payments, amount_balance FROM ({_BALANCE_SQL}) b
"""


def refresh_folio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every folio re-totaled from its distinct lines, with payments and balance."""
    t = Tables(spark, data_dir)
    return ops.refresh_folio_totals(t.folio, t.folio_line, t.payment)


REFRESH_FOLIO_TOTALS_SQL = f"""
WITH lt AS ({_LINE_TOTALS_SQL}),
x AS (
  SELECT f.folio_id,
         CAST(coalesce(lt.lines_untaxed, 0) AS DECIMAL(18,2)) AS amount_untaxed,
         CAST(coalesce(lt.lines_tax, 0) AS DECIMAL(18,2)) AS amount_tax,
         CAST(coalesce(p.amount_payments, 0) AS DECIMAL(18,2)) AS amount_payments
  FROM folio f LEFT JOIN lt USING (folio_id) LEFT JOIN ({_PAID_SQL}) p USING (folio_id))
SELECT folio_id, amount_untaxed, amount_tax, amount_payments,
       CAST(amount_untaxed + amount_tax - amount_payments AS DECIMAL(18,2)) AS amount_balance
FROM x
"""


def stale_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folios whose stored amounts differ from the totals of their lines."""
    t = Tables(spark, data_dir)
    return ops.stale_totals_audit(t.folio, t.folio_line)


STALE_TOTALS_AUDIT_SQL = f"""
WITH lt AS ({_LINE_TOTALS_SQL}),
x AS (
  SELECT f.folio_id, f.amount_untaxed AS stored_untaxed,
         CAST(coalesce(lt.lines_untaxed, 0) AS DECIMAL(18,2)) AS lines_untaxed,
         f.amount_tax AS stored_tax,
         CAST(coalesce(lt.lines_tax, 0) AS DECIMAL(18,2)) AS lines_tax,
         coalesce(lt.lines, 0) AS lines
  FROM folio f LEFT JOIN lt USING (folio_id))
SELECT * FROM x
WHERE stored_untaxed IS DISTINCT FROM lines_untaxed OR stored_tax IS DISTINCT FROM lines_tax
"""


def night_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily closing of every hotel: nights charged, revenue, average rate and payments."""
    t = Tables(spark, data_dir)
    return ops.night_audit(t.folio, t.folio_line, t.payment)


NIGHT_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT line_id, folio_id, qty, price_unit, checkin_date FROM folio_line
           WHERE line_type = 'room' AND qty >= 1),
n AS (SELECT f.hotel_id, CAST(coalesce(l.checkin_date, f.checkin_date) AS DATE) AS start,
             f.currency, l.price_unit, unnest(range(l.qty)) AS later
      FROM l JOIN folio f ON f.folio_id = l.folio_id WHERE f.state IS DISTINCT FROM 'cancel'),
a AS (SELECT hotel_id, start + CAST(later AS INTEGER) AS day, currency, 1 AS nights,
             price_unit AS revenue, NULL AS paid FROM n
      UNION ALL
      SELECT f.hotel_id, p.payment_date, p.currency, 0, NULL, p.amount
      FROM payment p LEFT JOIN folio f ON f.folio_id = p.folio_id),
d AS (SELECT hotel_id, day, currency, CAST(sum(nights) AS BIGINT) AS room_nights,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS room_revenue,
             CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS payments
      FROM a GROUP BY hotel_id, day, currency)
SELECT hotel_id, day, currency, room_nights, room_revenue,
       CASE WHEN room_nights > 0 THEN CAST(sign(room_revenue) * (
         (CAST(abs(room_revenue) * 200 AS HUGEINT) + room_nights) // (2 * room_nights)) / 100.0
         AS DECIMAL(18,2)) END AS average_rate, payments
FROM d
"""


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each folio's payments as detail rows plus one total row per folio."""
    t = Tables(spark, data_dir)
    return ops.payment_ledger(t.payment)


PAYMENT_LEDGER_SQL = """
SELECT folio_id, payment_id, payment_date, journal, amount, state, create_uid,
       false AS is_total
FROM payment WHERE folio_id IS NOT NULL
UNION ALL
SELECT folio_id, NULL, NULL, NULL, CAST(sum(amount) AS DECIMAL(18,2)), NULL, NULL, true
FROM payment WHERE folio_id IS NOT NULL GROUP BY folio_id
"""


def company_currency_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's amount in company currency when foreign, from its last journal item."""
    t = Tables(spark, data_dir)
    return ops.company_currency_amount(t.payment, t.company, t.move_line)


# Company-currency amount of each payment from its last journal item.
COMPANY_AMOUNT_SQL = """
WITH last AS (
  SELECT payment_id,
         arg_max(CASE WHEN credit <> 0 THEN credit ELSE debit END, seq) AS v
  FROM move_line GROUP BY payment_id)
SELECT p.payment_id, p.currency, c.currency AS company_currency,
       CAST(CASE WHEN p.currency IS NOT DISTINCT FROM c.currency THEN NULL
                 ELSE coalesce(last.v, 0) END AS DECIMAL(18,2)) AS company_amount
FROM payment p LEFT JOIN company c ON c.company_id = p.company_id
LEFT JOIN last ON last.payment_id = p.payment_id
"""
COMPANY_CURRENCY_AMOUNT_SQL = COMPANY_AMOUNT_SQL


def non_draft_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that have left the draft state."""
    t = Tables(spark, data_dir)
    return ops.non_draft_payments(t.payment)


NON_DRAFT_PAYMENTS_SQL = """
SELECT payment_id, folio_id, partner_id, amount, currency, state
FROM payment WHERE state IS DISTINCT FROM 'draft'
"""


def receivables_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances rolled up by currency, company and hotel, with subtotals."""
    t = Tables(spark, data_dir)
    return ops.receivables_rollup(t.folio, t.payment, t.hotel)


RECEIVABLES_ROLLUP_SQL = f"""
WITH b AS (
  SELECT x.currency, h.company_id, x.hotel_id, x.amount_balance AS bal
  FROM ({_BALANCE_SQL}) x LEFT JOIN hotel h ON h.hotel_id = x.hotel_id)
SELECT CASE grouping(currency, company_id, hotel_id) WHEN 0 THEN 'hotel'
            WHEN 1 THEN 'company' ELSE 'currency' END AS level,
       currency, company_id, hotel_id, count(*) AS folios,
       CAST(sum(bal) AS DECIMAL(28,2)) AS balance_total,
       CAST(sum(CASE WHEN bal > 0 THEN bal ELSE 0 END) AS DECIMAL(28,2)) AS owing_total,
       count(*) FILTER (WHERE bal > 0) AS owing_folios
FROM b
GROUP BY GROUPING SETS ((currency, company_id, hotel_id), (currency, company_id), (currency))
"""


def guest_stay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, nights, billing and payments of every guest across the chain."""
    t = Tables(spark, data_dir)
    return ops.guest_stay_history(t.folio, t.payment, t.hotel, t.company)


GUEST_STAY_HISTORY_SQL = f"""
WITH th AS ({THRESHOLD_SQL}),
b AS ({_BALANCE_SQL}),
x AS (
  SELECT b.partner_id, b.state, b.checkin_date, b.checkout_date, b.amount_total,
         b.amount_payments,
         {billable_days_sql('b.checkin_date', 'b.checkout_date', 'th.additional_hours')} AS n
  FROM b JOIN th USING (folio_id) WHERE b.partner_id IS NOT NULL)
SELECT partner_id, count(*) AS folios, count(*) FILTER (WHERE state = 'cancel') AS cancelled,
       CAST(sum(n) AS BIGINT) AS nights, min(checkin_date) AS first_checkin,
       max(checkout_date) AS last_checkout,
       CAST(sum(amount_total) AS DECIMAL(28,2)) AS billed,
       CAST(sum(amount_payments) AS DECIMAL(28,2)) AS paid,
       CAST(sum(amount_total) - sum(amount_payments) AS DECIMAL(28,2)) AS balance
FROM x GROUP BY partner_id
"""


def link_payments_to_invoices(spark: SparkSession, data_dir: str,
                              earlier: DataFrame | None = None,
                              run_dir: str | None = None) -> DataFrame:
    """Link each payment to its folio's invoices, keeping ``earlier`` links.

    Writes the ``payment_invoice`` link table to a fresh run folder and returns
    it; running again with that table as ``earlier`` adds no rows.
    """
    t = Tables(spark, data_dir)
    run = run_dir or new_run_dir(spark, "link_payments_to_invoices")
    write_snapshot(ops.link_payments_to_invoices(t.payment, t.invoice, earlier), run,
                   "payment_invoice")
    return read_snapshot(spark, run, "payment_invoice")


LINK_PAYMENTS_TO_INVOICES_SQL = """
SELECT DISTINCT p.payment_id, i.invoice_id, p.folio_id
FROM payment p JOIN invoice i ON i.folio_id = p.folio_id
WHERE p.folio_id IS NOT NULL
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-draft payments whose journal items are missing or do not balance."""
    t = Tables(spark, data_dir)
    return ops.payment_reconciliation(t.payment, t.move_line)


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT payment_id, count(*) AS items, sum(debit) AS debit, sum(credit) AS credit
           FROM move_line GROUP BY payment_id)
SELECT p.payment_id, p.company_id, p.state, p.amount, coalesce(i.items, 0) AS items,
       CAST(coalesce(i.debit, 0) AS DECIMAL(28,2)) AS debit,
       CAST(coalesce(i.credit, 0) AS DECIMAL(28,2)) AS credit,
       CASE WHEN i.payment_id IS NULL THEN 'no items' ELSE 'unbalanced' END AS issue
FROM payment p LEFT JOIN i ON i.payment_id = p.payment_id
WHERE p.state IS DISTINCT FROM 'draft' AND (i.payment_id IS NULL OR i.debit <> i.credit)
"""
