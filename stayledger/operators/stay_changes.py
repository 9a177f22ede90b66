"""Bulk stay changes: extend stays by a day, and check folios out.

Both return the changed rows only (one row per changed folio or line);
callers merge them into the current tables by key. Lines are de-duplicated
first, because the line export repeats some rows verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import MONEY_TYPE, line_subtotal, line_tax
from stayledger.functions.stay import billable_days
from stayledger.operators.billing import payments_by_folio
from stayledger.operators.stays import distinct_lines, with_threshold

ONE_DAY = "INTERVAL 86400 SECONDS"


def selected(folio: DataFrame, ids: DataFrame) -> DataFrame:
    return folio.join(ids.select("folio_id").distinct(), "folio_id", "left_semi")


def redated_lines(folio_line: DataFrame, moves: DataFrame, now: Column) -> DataFrame:
    """Lines of the folios in ``moves`` (folio_id, new_checkout, additional_hours), re-dated.

    The quantity is recomputed by the billable-days rule with the threshold of the
    line's folio; for that alone, a missing line check-in counts as ``now``.
    """
    # Only the lines of these folios are de-duplicated.
    theirs = folio_line.join(moves.select("folio_id"), "folio_id", "left_semi").select(*folio_line.columns)
    lines = distinct_lines(theirs).join(moves, "folio_id")
    cin = F.coalesce(F.col("checkin_date"), now)
    cout = F.col("new_checkout")
    qty = billable_days(cin, cout, F.coalesce(F.col("additional_hours"), F.lit(0)))
    cols = []
    for c in folio_line.columns:
        if c == "checkout_date":
            cols.append(cout.alias(c))
        elif c == "qty":
            cols.append(qty.alias(c))
        else:
            cols.append(F.col(c))
    return lines.select(*cols)


def extend_stay(folio: DataFrame, folio_line: DataFrame, hotel: DataFrame,
                company: DataFrame, ids: DataFrame, now: Column
                ) -> tuple[DataFrame, DataFrame]:
    """Move checkout of the folios in ``ids`` one day later, with all their lines.

    Returns ``(changed_folios, changed_lines)`` with the columns of ``folio`` and
    ``folio_line``. Folios without a checkout date are not changed. Bookings
    are not touched, so an extension may double-book a room.
    """
    sel = with_threshold(selected(folio, ids).where(F.col("checkout_date").isNotNull()),
                         hotel, company)
    new_out = F.col("checkout_date") + F.expr(ONE_DAY)
    moved = sel.withColumn("checkout_date", new_out).withColumn(
        "duration", billable_days(F.col("checkin_date"), F.col("checkout_date"),
                                  F.col("additional_hours")))
    changed_folios = moved.select(*folio.columns)
    moves = moved.select("folio_id", F.col("checkout_date").alias("new_checkout"), "additional_hours")
    return changed_folios, redated_lines(folio_line, moves, now)


def _checked_out(folio: DataFrame, hotel: DataFrame, company: DataFrame,
                 ids: DataFrame) -> DataFrame:
    return with_threshold(selected(folio, ids).where(F.col("checkout_date").isNotNull()),
                          hotel, company)


def _redate() -> Column:
    return ~F.col("invoice_status").eqNullSafe(F.lit("invoiced"))


def checkout_lines(folio: DataFrame, folio_line: DataFrame, hotel: DataFrame,
                   company: DataFrame, ids: DataFrame, now: Column) -> DataFrame:
    """Lines of the folios in ``ids`` that checkout re-dates to ``now``.

    Only folios with a checkout date that are not invoiced are re-dated; each
    of their lines takes ``now`` as checkout and a recomputed quantity.
    """
    sel = _checked_out(folio, hotel, company, ids)
    moves = sel.where(_redate()).select("folio_id", now.alias("new_checkout"), "additional_hours")
    return redated_lines(folio_line, moves, now)


def checkout_folios(folio: DataFrame, hotel: DataFrame, company: DataFrame,
                    ids: DataFrame, now: Column, new_lines: DataFrame) -> DataFrame:
    """Folios of ``ids`` after checkout at ``now``, given their re-dated lines.

    Folios with a checkout date are marked checked out (``picking``); unless
    invoiced, they take ``now`` as checkout and their duration and amounts are
    recomputed from ``new_lines`` (the output of ``checkout_lines``, ideally
    read back from where it was written so the lines are not computed twice).
    """
    sel = _checked_out(folio, hotel, company, ids)
    redate = _redate()
    totals = new_lines.select(
        "folio_id", line_subtotal(F.col("qty"), F.col("price_unit")).alias("sub"),
        "tax_rate").select("folio_id", "sub", line_tax(F.col("sub"), F.col("tax_rate")).alias("tax")
                           ).groupBy("folio_id").agg(F.sum("sub").alias("_untaxed"),
                                                     F.sum("tax").alias("_tax"))
    j = sel.join(totals, "folio_id", "left")
    zero = F.lit(0).cast(MONEY_TYPE)
    new_cols = {
        "checkout_date": F.when(redate, now).otherwise(F.col("checkout_date")),
        "duration": F.when(redate, billable_days(F.col("checkin_date"), now,
                                                 F.col("additional_hours")))
        .otherwise(F.col("duration")),
        "amount_untaxed": F.when(redate, F.coalesce("_untaxed", zero))
        .otherwise(F.col("amount_untaxed")).cast(MONEY_TYPE),
        "amount_tax": F.when(redate, F.coalesce("_tax", zero))
        .otherwise(F.col("amount_tax")).cast(MONEY_TYPE),
        "hotel_policy": F.lit("picking"),
    }
    return j.select(*[new_cols[c].alias(c) if c in new_cols else F.col(c)
                      for c in folio.columns])


def checkout(folio: DataFrame, folio_line: DataFrame, hotel: DataFrame,
             company: DataFrame, ids: DataFrame, now: Column
             ) -> tuple[DataFrame, DataFrame]:
    """Check out the folios in ``ids`` at ``now``: ``(changed_folios, changed_lines)``.

    The caller dirties the rooms and computes amounts due.
    """
    lines = checkout_lines(folio, folio_line, hotel, company, ids, now)
    return checkout_folios(folio, hotel, company, ids, now, lines), lines


def amounts_due(folio_after: DataFrame, payment: DataFrame) -> DataFrame:
    """Balance of each folio after the change and the amount due when above 0."""
    # Only the payments of these folios are summed, not the whole table.
    mine = payment.join(folio_after.select("folio_id").distinct(), "folio_id", "left_semi")
    paid = payments_by_folio(mine).drop("payment_count")
    bal = (F.col("amount_untaxed") + F.col("amount_tax")
           - F.coalesce("amount_payments", F.lit(0).cast(MONEY_TYPE))).cast(MONEY_TYPE)
    return folio_after.join(paid, "folio_id", "left").withColumn(
        "amount_balance", bal).withColumn(
        "amount_due", F.when(F.col("amount_balance") > 0, F.col("amount_balance")))
