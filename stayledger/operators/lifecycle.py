"""Folio lifecycle: allowed actions, edit locks, seeded payments, copies,
forbidden reopenings, copy chains and delete blockers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.billing import with_balance
from stayledger.operators.events import valid_events
from stayledger.operators.intervals import previous_in_order
from stayledger.session import work_dir


def _is(c: str, *values: str) -> Column:
    """Exact text match, false (never NULL) on a NULL column."""
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def folio_action_flags(folio: DataFrame) -> DataFrame:
    """Which front-desk actions each folio allows.

    The flags mirror the conditions under which the desk shows each button;
    a cancelled folio that never checked out can still be extended.
    """
    closed = _is("state", "cancel", "done")
    invoiced = _is("invoice_status", "invoiced")
    out = _is("hotel_policy", "picking")
    keep_open = ~((closed | invoiced) & out)
    return folio.select(
        "folio_id",
        _is("state", "draft").alias("can_print"),
        (~(closed | invoiced)).alias("can_pay"),
        keep_open.alias("can_order"),
        keep_open.alias("can_extend"),
        keep_open.alias("can_recompute"),
        (~(closed | _is("state", "draft") | out)).alias("can_checkout"),
    )


def folio_edit_locks(folio: DataFrame) -> DataFrame:
    """Companions and payments are editable in draft/sent; lines lock in cancel/done."""
    editable = _is("state", "draft", "sent")
    return folio.select("folio_id", "state", editable.alias("companions_editable"),
                        editable.alias("payments_editable"),
                        _is("state", "cancel", "done").alias("lines_locked"))


def draft_payments(folio: DataFrame, ids: DataFrame) -> DataFrame:
    """Seed an inbound draft payment, without amount, for each folio in ``ids``.

    A folio with no guest is rejected with reason ``no guest``.
    """
    f = folio.join(ids.select("folio_id"), "folio_id", "left_semi")
    guest = F.col("partner_id").isNotNull()
    return f.select(
        "folio_id", "partner_id",
        F.when(guest, F.lit("inbound")).alias("payment_type"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.when(guest, F.lit("draft")).alias("state"),
        F.when(~guest, F.lit("no guest")).alias("reject_reason"),
    )


def _chosen(df: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``df`` left-joined to the distinct keys of ``ids``, and a flag for membership."""
    marks = ids.select(key).distinct().withColumn("_chosen", F.lit(True))
    return df.join(marks, key, "left"), F.coalesce(F.col("_chosen"), F.lit(False))


def _replace(df: DataFrame, columns: list[str], new: dict[str, Column]) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])


def mark_registration_sent(folio: DataFrame, ids: DataFrame) -> DataFrame:
    """New folio snapshot: draft folios in ``ids`` become ``sent``; others keep their state."""
    j, chosen = _chosen(folio, ids, "folio_id")
    sent = chosen & (F.col("state") == "draft")
    return _replace(j, folio.columns,
                    {"state": F.when(sent, F.lit("sent")).otherwise(F.col("state"))})


def post_payments(payment: DataFrame, ids: DataFrame) -> DataFrame:
    """New payment snapshot: drafts in ``ids`` become ``posted``. Idempotent."""
    j, chosen = _chosen(payment, ids, "payment_id")
    post = chosen & (F.col("state") == "draft")
    return _replace(j, payment.columns,
                    {"state": F.when(post, F.lit("posted")).otherwise(F.col("state"))})


def settlement_due(folio: DataFrame, payment: DataFrame, ids: DataFrame) -> DataFrame:
    """Proposed inbound payments from the guest for folios in ``ids`` whose balance is above 0."""
    f = folio.join(ids.select("folio_id").distinct(), "folio_id", "left_semi").select(
        "folio_id", "partner_id", "amount_untaxed", "amount_tax")
    mine = payment.join(f.select("folio_id"), "folio_id", "left_semi")
    return with_balance(f, mine).where(F.col("amount_balance") > 0).select(
        "folio_id", "partner_id", F.lit("inbound").alias("payment_type"),
        F.col("amount_balance").alias("amount"), F.lit("draft").alias("state"))


def adult_count(folio: DataFrame) -> DataFrame:
    """Adults of each folio: the guest plus every distinct companion, whatever their age."""
    n = F.coalesce(F.size(F.array_distinct("companion_ids")), F.lit(0))
    return folio.select("folio_id", (F.lit(1) + n).cast("int").alias("adults"))


def duplicate_folios(folio: DataFrame, id_map: DataFrame) -> DataFrame:
    """Draft copies of folios: same guest, hotel, dates, notes and companions.

    ``id_map`` pairs ``folio_id`` with an unused ``new_folio_id``. Copies carry
    no lines or payments, so their amounts are 0. Rows have the folio table's
    columns plus ``source_folio_id``.
    """
    m = id_map.select("folio_id", "new_folio_id")
    j = folio.join(m, "folio_id")
    zero = F.lit(0).cast("decimal(18,2)")
    return j.select(
        F.col("new_folio_id").alias("folio_id"),
        F.concat(F.col("name"), F.lit(" (copy)")).alias("name"),
        "partner_id", "hotel_id", "checkin_date", "checkout_date",
        F.lit(None).cast("int").alias("duration"),
        F.lit("draft").alias("state"),
        F.lit("no").alias("invoice_status"),
        F.lit("manual").alias("hotel_policy"),
        zero.alias("amount_untaxed"), zero.alias("amount_tax"),
        "currency", "companion_ids", "notes",
        F.col("folio_id").alias("source_folio_id"),
    )


def reopen_violations(desk_event: DataFrame) -> DataFrame:
    """State events that set a cancelled folio back to draft.

    The previous state event of a folio is found by an ordered scan split by
    day, so a folio with a very long event history is not one task.
    """
    ev = valid_events(desk_event, ("state",)).select("folio_id", "event_id", "event_ts",
                                                      "status")
    p = previous_in_order(ev, ["folio_id"], "event_ts", "event_id", ["status"], ntz=False)
    return p.where((F.col("status") == "draft") & (F.col("prev_status") == "cancel")).select(
        "folio_id", "event_id", "event_ts", "prev_event_id", "prev_event_ts")


def resolve_chains(links: DataFrame, checkpoint_every: int = 1,
                   max_rounds: int = 64) -> DataFrame:
    """Root, depth and chain length of every folio on a chain of copy links.

    ``links``: ``source_folio_id -> copy_folio_id``, each folio the source of
    at most one link and the copy of at most one. Chains are resolved by
    pointer doubling: each round every folio jumps to its pointer's pointer,
    so a chain of n links takes about log2(n) rounds of one join each. Each
    round's result is checkpointed to the shared checkpoint folder so the
    lineage stays short and a lost executor costs one round at most. Folios
    still unresolved after ``max_rounds``, as on a cycle, raise a ValueError.
    """
    work_dir(links.sparkSession)
    l = links.select(F.col("copy_folio_id").alias("node"),
                     F.col("source_folio_id").alias("up")).distinct()
    nodes = (l.select(F.col("node")).union(l.select(F.col("up").alias("node")))
             .distinct())
    # State per folio: ``anc`` (furthest known ancestor, NULL once at the root)
    # and ``dist`` (links walked so far).
    state = nodes.join(l, "node", "left").select(
        "node", F.col("up").alias("anc"),
        F.when(F.col("up").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("up").isNull().alias("done"))
    state = state.checkpoint(eager=True)
    for i in range(max_rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.alias("s").join(
            state.select(F.col("node").alias("_n"), F.col("anc").alias("_anc"),
                         F.col("dist").alias("_dist"), F.col("done").alias("_done")),
            F.col("s.anc") == F.col("_n"), "left")
        jump = ~F.col("done") & F.col("_anc").isNotNull()
        state = nxt.select(
            "node",
            F.when(jump, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(jump, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
            (F.col("done") | F.coalesce(F.col("_done"), F.lit(True))).alias("done"),
        )
        if (i + 1) % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
    else:
        if state.where(~F.col("done")).limit(1).count():
            raise ValueError(f"copy links hold a cycle, or a chain too long for {max_rounds} rounds")
    rooted = state.select(
        F.col("node").alias("folio_id"),
        F.coalesce(F.col("anc"), F.col("node")).alias("root_folio_id"),
        F.col("dist").cast("int").alias("depth"))
    sizes = rooted.groupBy("root_folio_id").agg(F.count(F.lit(1)).cast("int").alias("chain_length"))
    return rooted.join(sizes, "root_folio_id").select(
        "folio_id", "root_folio_id", "depth", "chain_length")


def delete_blockers(folio: DataFrame, payment: DataFrame, vehicle: DataFrame,
                    invoice: DataFrame) -> DataFrame:
    """Folios referred to by payments and vehicles referred to by invoices cannot be deleted."""
    pay = payment.where(F.col("folio_id").isNotNull()).groupBy("folio_id").agg(
        F.count(F.lit(1)).alias("n"))
    inv = invoice.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"))
    f = folio.select("folio_id").join(pay, "folio_id", "left").select(
        F.lit("folio").alias("kind"), F.col("folio_id").alias("id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("references"))
    v = vehicle.select("vehicle_id").join(inv, "vehicle_id", "left").select(
        F.lit("vehicle").alias("kind"), F.col("vehicle_id").alias("id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("references"))
    return f.unionByName(v).withColumn("deletable", F.col("references") == 0)
