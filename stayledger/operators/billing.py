"""Folio money: payments, balances, line totals, ledgers and receivables.

Every per-folio figure is aggregated to one row per folio before it is joined
to the folio table, so a folio's lines, payments and companions never multiply
each other. Aggregations run partially on the map side first, so a house
account that collects a large share of all payments does not overload one task.

Amounts follow the stored values at face value: no filter on payment state or
direction and no currency conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    line_subtotal,
    line_tax,
)
from stayledger.operators.stays import distinct_lines, with_threshold
from stayledger.functions.stay import billable_days

def zero_money():
    return F.lit(0).cast(MONEY_TYPE)


def payments_by_folio(payment: DataFrame) -> DataFrame:
    """``folio_id, payment_count, amount_payments`` over payments with a folio."""
    return (
        payment.where(F.col("folio_id").isNotNull())
        .groupBy("folio_id")
        .agg(F.count(F.lit(1)).alias("payment_count"),
             F.sum("amount").alias("amount_payments"))
    )


def folio_payments(folio: DataFrame, payment: DataFrame) -> DataFrame:
    """Number and total of the payments of every folio (0 and 0 when none)."""
    return (
        folio.select("folio_id")
        .join(payments_by_folio(payment), "folio_id", "left")
        .select("folio_id",
                F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
                F.coalesce("amount_payments", zero_money()).cast(MONEY_TYPE).alias("amount_payments"))
    )


def with_balance(folio: DataFrame, payment: DataFrame) -> DataFrame:
    """Folio rows plus ``amount_total``, ``amount_payments`` and ``amount_balance``."""
    paid = F.coalesce("amount_payments", zero_money())
    total = F.col("amount_untaxed") + F.col("amount_tax")
    return (
        folio.join(payments_by_folio(payment).drop("payment_count"), "folio_id", "left")
        .withColumn("amount_total", total.cast(MONEY_TYPE))
        .withColumn("amount_payments", paid.cast(MONEY_TYPE))
        .withColumn("amount_balance", (total - paid).cast(MONEY_TYPE))
    )


def folio_balance(folio: DataFrame, payment: DataFrame) -> DataFrame:
    """Balance of every folio: stored untaxed plus tax, minus all its payments."""
    f = folio.select("folio_id", "amount_untaxed", "amount_tax")
    return with_balance(f, payment).select(
        "folio_id", "amount_total", "amount_payments", "amount_balance")


def owing_folios(folio: DataFrame, payment: DataFrame) -> DataFrame:
    """Folios whose balance is above 0, with their payments total and balance."""
    f = folio.select("folio_id", "name", "partner_id", "amount_untaxed", "amount_tax")
    return with_balance(f, payment).where(F.col("amount_balance") > 0).select(
        "folio_id", "name", "partner_id", "amount_untaxed", "amount_tax",
        "amount_payments", "amount_balance")


def line_totals(folio_line: DataFrame) -> DataFrame:
    """Per folio: ``lines``, ``lines_untaxed`` and ``lines_tax`` of its distinct lines."""
    lines = distinct_lines(
        folio_line.select("line_id", "folio_id", "qty", "price_unit", "tax_rate"))
    sub = line_subtotal(F.col("qty"), F.col("price_unit"))
    return (
        lines.select("folio_id", sub.alias("sub"),
                     line_tax(sub, F.col("tax_rate")).alias("tax"))
        .groupBy("folio_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.sum("sub").alias("lines_untaxed"),
             F.sum("tax").alias("lines_tax"))
    )


def refresh_folio_totals(folio: DataFrame, folio_line: DataFrame,
                         payment: DataFrame) -> DataFrame:
    """Re-total every folio from its lines, then recompute its balance."""
    f = (
        folio.select("folio_id")
        .join(line_totals(folio_line), "folio_id", "left")
        .select("folio_id",
                F.coalesce("lines_untaxed", zero_money()).cast(MONEY_TYPE).alias("amount_untaxed"),
                F.coalesce("lines_tax", zero_money()).cast(MONEY_TYPE).alias("amount_tax"))
    )
    return with_balance(f, payment).select(
        "folio_id", "amount_untaxed", "amount_tax", "amount_payments", "amount_balance")


def stale_totals_audit(folio: DataFrame, folio_line: DataFrame) -> DataFrame:
    """Folios whose stored amounts disagree with the totals of their lines."""
    j = folio.select("folio_id", "amount_untaxed", "amount_tax").join(
        line_totals(folio_line), "folio_id", "left")
    out = j.select(
        "folio_id",
        F.col("amount_untaxed").alias("stored_untaxed"),
        F.coalesce("lines_untaxed", zero_money()).cast(MONEY_TYPE).alias("lines_untaxed"),
        F.col("amount_tax").alias("stored_tax"),
        F.coalesce("lines_tax", zero_money()).cast(MONEY_TYPE).alias("lines_tax"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )
    return out.where(
        ~F.col("stored_untaxed").eqNullSafe(F.col("lines_untaxed"))
        | ~F.col("stored_tax").eqNullSafe(F.col("lines_tax")))


def night_audit(folio: DataFrame, folio_line: DataFrame, payment: DataFrame) -> DataFrame:
    """Room nights, room revenue, average rate and payments per hotel, day and currency.

    A room line of a folio that is not cancelled charges its price once for each
    of its days, from its check-in (or else the folio's) on. Payments count on
    their own date and in their own currency, summed per folio before they meet
    its hotel.
    """
    lines = distinct_lines(folio_line.where((F.col("line_type") == "room") & (F.col("qty") >= 1)).select(
        "line_id", "folio_id", "qty", "price_unit", F.col("checkin_date").alias("line_checkin")))
    start = F.to_date(F.coalesce("line_checkin", "checkin_date"))
    nights = (
        lines.join(folio.where(~F.col("state").eqNullSafe("cancel")).select(
            "folio_id", "hotel_id", "checkin_date", "currency"), "folio_id")
        .select("hotel_id", start.alias("start"), "currency", "price_unit",
                F.explode(F.sequence(F.lit(0), F.col("qty") - 1)).alias("later"))
        .select("hotel_id", F.date_add("start", F.col("later")).alias("day"), "currency",
                F.lit(1).alias("nights"), F.col("price_unit").alias("revenue"),
                F.lit(None).cast(TOTAL_TYPE).alias("paid")))
    paid = (
        payment.groupBy("folio_id", F.col("payment_date").alias("day"), "currency")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("paid"))
        .join(folio.select("folio_id", "hotel_id"), "folio_id", "left")
        .select("hotel_id", "day", "currency", F.lit(0).alias("nights"),
                F.lit(None).cast(MONEY_TYPE).alias("revenue"), "paid"))
    daily = nights.unionByName(paid).groupBy("hotel_id", "day", "currency").agg(
        F.sum("nights").alias("room_nights"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_TYPE).alias("room_revenue"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL_TYPE).alias("payments"))
    rate = F.when(F.col("room_nights") > 0, F.round(F.col("room_revenue") / F.col("room_nights"), 2))
    return daily.select("hotel_id", "day", "currency", "room_nights", "room_revenue",
                        rate.cast(MONEY_TYPE).alias("average_rate"), "payments")


def payment_ledger(payment: DataFrame) -> DataFrame:
    """Each folio's payments as detail rows, plus one total row per folio."""
    p = payment.where(F.col("folio_id").isNotNull())
    detail = p.select(
        "folio_id", "payment_id", "payment_date", "journal",
        F.col("amount").cast(MONEY_TYPE).alias("amount"), "state", "create_uid",
        F.lit(False).alias("is_total"))
    totals = p.groupBy("folio_id").agg(F.sum("amount").alias("amount")).select(
        "folio_id", F.lit(None).cast("long").alias("payment_id"),
        F.lit(None).cast("date").alias("payment_date"),
        F.lit(None).cast("string").alias("journal"),
        F.col("amount").cast(MONEY_TYPE).alias("amount"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("long").alias("create_uid"),
        F.lit(True).alias("is_total"))
    return detail.unionByName(totals)


def last_item_amount(move_line: DataFrame) -> DataFrame:
    """Per payment: the credit of its last journal item, or its debit if the credit is 0."""
    value = F.when(F.col("credit") != 0, F.col("credit")).otherwise(F.col("debit"))
    return move_line.groupBy("payment_id").agg(
        F.max_by(value, F.col("seq")).alias("last_item_amount"))


def with_company_amount(payment: DataFrame, company: DataFrame,
                        move_line: DataFrame) -> DataFrame:
    """Add ``company_currency`` and ``company_amount`` to payment rows.

    ``company_amount`` is NULL for a payment in its company's currency; else
    the amount booked on its last journal item, 0 with no items. A payment
    whose company is unknown counts as foreign.
    """
    cur = F.broadcast(company.select(
        "company_id", F.col("currency").alias("company_currency")))
    j = payment.join(cur, "company_id", "left").join(
        last_item_amount(move_line), "payment_id", "left")
    same = F.col("currency").eqNullSafe(F.col("company_currency"))
    return j.withColumn(
        "company_amount",
        F.when(same, F.lit(None).cast(MONEY_TYPE))
        .otherwise(F.coalesce("last_item_amount", zero_money())).cast(MONEY_TYPE),
    ).drop("last_item_amount")


def company_currency_amount(payment: DataFrame, company: DataFrame,
                            move_line: DataFrame) -> DataFrame:
    """For each payment: its amount in company currency when foreign, else NULL."""
    p = payment.select("payment_id", "company_id", "currency")
    return with_company_amount(p, company, move_line).select(
        "payment_id", "currency", "company_currency", "company_amount")


def payment_reconciliation(payment: DataFrame, move_line: DataFrame) -> DataFrame:
    """Non-draft payments whose journal items do not balance, or that have none.

    Items are summed per payment first (a partial aggregate), then joined to
    the payments; ``issue`` is ``no items`` or ``unbalanced``.
    """
    items = move_line.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"))
    p = payment.where(~F.col("state").eqNullSafe(F.lit("draft"))).select(
        "payment_id", "company_id", "state", "amount")
    j = p.join(items, "payment_id", "left")
    issue = (F.when(F.col("items").isNull(), F.lit("no items"))
             .when(F.col("debit") != F.col("credit"), F.lit("unbalanced")))
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "payment_id", "company_id", "state", "amount",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("debit", zero_money()).cast("decimal(28,2)").alias("debit"),
        F.coalesce("credit", zero_money()).cast("decimal(28,2)").alias("credit"),
        "issue")


def non_draft_payments(payment: DataFrame) -> DataFrame:
    """Payments that have left the draft state (exact text match on ``draft``)."""
    return payment.where(~F.col("state").eqNullSafe(F.lit("draft"))).select(
        "payment_id", "folio_id", "partner_id", "amount", "currency", "state")


def receivables_rollup(folio: DataFrame, payment: DataFrame, hotel: DataFrame) -> DataFrame:
    """Folio balances rolled up by currency, company and hotel, never across currencies."""
    f = folio.select("folio_id", "hotel_id", "currency", "amount_untaxed", "amount_tax")
    b = with_balance(f, payment).join(
        hotel.select("hotel_id", "company_id"), "hotel_id", "left")
    bal = F.col("amount_balance")
    g = b.groupingSets(
        [["currency", "company_id", "hotel_id"], ["currency", "company_id"], ["currency"]],
        "currency", "company_id", "hotel_id",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("folios"),
        F.sum(bal).alias("balance_total"),
        F.sum(F.when(bal > 0, bal).otherwise(zero_money())).alias("owing_total"),
        F.count_if(bal > 0).alias("owing_folios"),
    )
    level = (F.when(F.col("gid") == 0, "hotel").when(F.col("gid") == 1, "company")
             .otherwise("currency"))
    return g.select(
        level.alias("level"), "currency", "company_id", "hotel_id", "folios",
        F.col("balance_total").cast(TOTAL_TYPE).alias("balance_total"),
        F.col("owing_total").cast(TOTAL_TYPE).alias("owing_total"),
        "owing_folios")


def guest_stay_history(folio: DataFrame, payment: DataFrame, hotel: DataFrame,
                       company: DataFrame) -> DataFrame:
    """Stays and billing of every guest (partner set on a folio) across the chain."""
    f = folio.where(F.col("partner_id").isNotNull()).select(
        "folio_id", "partner_id", "hotel_id", "state", "checkin_date", "checkout_date",
        "amount_untaxed", "amount_tax")
    f = with_threshold(f, hotel, company)
    f = with_balance(f, payment)
    nights = billable_days(F.col("checkin_date"), F.col("checkout_date"),
                           F.col("additional_hours"))
    g = f.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("folios"),
        F.count_if(F.col("state") == "cancel").alias("cancelled"),
        F.sum(nights).cast("long").alias("nights"),
        F.min("checkin_date").alias("first_checkin"),
        F.max("checkout_date").alias("last_checkout"),
        F.sum("amount_total").alias("billed"),
        F.sum("amount_payments").alias("paid"),
    )
    return g.select(
        "partner_id", "folios", "cancelled", "nights", "first_checkin", "last_checkout",
        F.col("billed").cast(TOTAL_TYPE).alias("billed"),
        F.col("paid").cast(TOTAL_TYPE).alias("paid"),
        (F.col("billed") - F.col("paid")).cast(TOTAL_TYPE).alias("balance"))


def link_payments_to_invoices(payment: DataFrame, invoice: DataFrame,
                              links: DataFrame | None = None) -> DataFrame:
    """Link every payment of a folio to that folio's invoices, keeping earlier links."""
    p = payment.where(F.col("folio_id").isNotNull()).select("payment_id", "folio_id")
    i = invoice.where(F.col("folio_id").isNotNull()).select("invoice_id", "folio_id")
    new = p.join(i, "folio_id").select("payment_id", "invoice_id", "folio_id")
    if links is not None:
        new = new.unionByName(links.select("payment_id", "invoice_id", "folio_id"))
    return new.dropDuplicates(["payment_id", "invoice_id"])


def invoice_folios(folio: DataFrame, folio_line: DataFrame, payment: DataFrame,
                   ids: DataFrame, last_invoice_id: int) -> DataFrame:
    """The invoice that each folio in ``ids`` gets, or why it gets none.

    Folios marked ``to invoice`` that have a line are invoiced. The folio_id
    (above 0) is added to ``last_invoice_id`` for the new id, so a task that
    runs again numbers its invoices alike and no sort of all folios is needed.
    """
    batch = folio.join(ids.select("folio_id").distinct(), "folio_id", "left_semi").select(
        "folio_id", "partner_id", "currency", "invoice_status")
    open_ids = batch.where(F.col("invoice_status") == "to invoice").select("folio_id")
    totals = line_totals(folio_line.join(open_ids, "folio_id", "left_semi"))
    paid = payments_by_folio(payment.join(open_ids, "folio_id", "left_semi"))
    reason = (F.when(~F.col("invoice_status").eqNullSafe("to invoice"), "not to invoice")
              .when(F.col("lines").isNull(), "no lines"))
    values = {
        "invoice_id": F.lit(last_invoice_id) + F.col("folio_id"),
        "partner_id": F.col("partner_id"),
        "currency": F.col("currency"),
        "lines": F.col("lines"),
        "amount_untaxed": F.coalesce("lines_untaxed", zero_money()).cast(MONEY_TYPE),
        "amount_tax": F.coalesce("lines_tax", zero_money()).cast(MONEY_TYPE),
        "payments": F.coalesce("payment_count", F.lit(0)).cast("long"),
    }
    return (
        batch.join(totals, "folio_id", "left").join(paid, "folio_id", "left")
        .withColumn("reject_reason", reason)
        .select("folio_id", *[F.when(F.col("reject_reason").isNull(), v).alias(k)
                              for k, v in values.items()], "reject_reason"))
