"""Import formats, laws of the state-change runs, the model and plan shapes."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from stayledger.operators import billing, models, reports
from stayledger.plans import availability as availability_jobs
from stayledger.plans import billing as billing_jobs
from stayledger.plans import runs
from stayledger.sources.tables import Tables, read_table


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_extend_twice_equals_two_days(spark, sf001):
    ids = read_table(spark, sf001, "folio").select("folio_id")
    once = runs.extend_stay_run(spark, sf001, ids)
    run_dir = tempfile.mkdtemp(prefix="extend-")
    # Second extension starts from the first run's snapshots.
    first_run = tempfile.mkdtemp(prefix="extend-first-")
    runs.extend_stay_run(spark, sf001, ids, run_dir=f"{first_run}/r")
    for name in ("company", "hotel"):
        os.symlink(f"{sf001}/{name}.parquet", f"{first_run}/r/{name}.parquet")
    os.rename(f"{first_run}/r/folio", f"{first_run}/r/folio.parquet")
    os.rename(f"{first_run}/r/folio_line", f"{first_run}/r/folio_line.parquet")
    twice = runs.extend_stay_run(spark, f"{first_run}/r", ids, run_dir=f"{run_dir}/r2")
    a = {r.folio_id: r for r in once.collect()}
    b = {r.folio_id: r for r in twice.collect()}
    no_checkin = {r.folio_id for r in read_table(spark, sf001, "folio").where(
        F.col("checkin_date").isNull()).collect()}
    for fid, r in a.items():
        if r.checkout_date is None:
            assert b[fid].checkout_date is None
            continue
        assert b[fid].checkout_date == r.checkout_date + dt.timedelta(days=1)
        # A stay without check-in has no billable days, however long.
        assert b[fid].duration == (0 if fid in no_checkin else r.duration + 1)
        assert b[fid].total_qty == r.total_qty + r.lines


def test_link_payments_rerun_adds_nothing(spark, sf001):
    payment = read_table(spark, sf001, "payment")
    invoice = read_table(spark, sf001, "invoice")
    first = billing.link_payments_to_invoices(payment, invoice)
    again = billing.link_payments_to_invoices(payment, invoice, links=first)
    assert spark_rows(first) == spark_rows(again)


def test_invoice_driver_rerun_changes_nothing(spark, sf001):
    invoice = read_table(spark, sf001, "invoice")
    vehicle = read_table(spark, sf001, "vehicle")
    ids = invoice.select("invoice_id")
    once = reports.invoice_driver(invoice, vehicle, ids)
    twice = reports.invoice_driver(once, vehicle, ids)
    assert spark_rows(once) == spark_rows(twice)


def test_checkout_hand_case(spark):
    folder = tempfile.mkdtemp(prefix="checkout-case-")
    stay = (dt.datetime(2024, 1, 10, 15), dt.datetime(2024, 1, 12, 13))
    folios = [(1, "F1", 7, 1, stay[0], stay[1], 2, "sale", "to invoice", "manual",
               "100.00", "19.00", "COP", [], None),
              (2, "F2", 7, 1, stay[0], stay[1], 2, "sale", "invoiced", "manual",
               "100.00", "19.00", "COP", [], None),
              (3, "F3", 7, 1, stay[0], None, 2, "sale", "to invoice", "manual",
               "100.00", "19.00", "COP", [], None)]
    from decimal import Decimal
    folios = [tuple(Decimal(v) if i in (10, 11) else v for i, v in enumerate(f))
              for f in folios]
    lines = [(10 + f, f, "room", 10, 101, "Room 204", stay[0], dt.datetime(2024, 1, 11, 13),
              1, Decimal("50.00"), Decimal("0.1900")) for f in (1, 2, 3)]
    tables = {
        "folio": (folios, read_schema("folio")),
        "folio_line": (lines, read_schema("folio_line")),
        "room": ([(1, 101, 1, "204", "Doble", 2, 2, Decimal("50.00"), "occupied", 0)],
                 read_schema("room")),
        "hotel": ([(1, 1, "H1", "Hotel", "America/Bogota")], read_schema("hotel")),
        "company": ([(1, "C", 0, "COP")], read_schema("company")),
        "payment": ([], read_schema("payment")),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    now = dt.datetime(2024, 1, 11, 10)
    out = {r.folio_id: r for r in runs.checkout_run(spark, folder, now=now,
                                                   run_dir=f"{folder}/run").collect()}
    assert out[1].checkout_date == now and out[1].duration == 1
    assert out[1].hotel_policy == "picking"
    assert out[1].amount_untaxed == Decimal("50.00") and out[1].amount_due == Decimal("59.50")
    assert out[2].checkout_date == stay[1] and out[2].duration == 2
    assert out[2].amount_untaxed == Decimal("100.00")
    assert out[3].checkout_date is None and out[3].amount_due is None
    assert out[3].hotel_policy == "manual"
    room = spark.read.parquet(f"{folder}/run/room").collect()[0]
    assert (room.status, room.color) == ("dirty", 7)
    lines_after = {r.line_id: r for r in spark.read.parquet(f"{folder}/run/folio_line").collect()}
    assert lines_after[11].checkout_date == now and lines_after[11].qty == 1
    assert lines_after[12].checkout_date == dt.datetime(2024, 1, 11, 13)
    # The input folder is never written to.
    assert sorted(os.listdir(folder)) == sorted([f"{n}.parquet" for n in tables] + ["run"])


def read_schema(name):
    from stayledger.sources.tables import SCHEMAS
    return SCHEMAS[name]


def test_model_learns_a_planted_signal(spark):
    # Made-up folios: guests with a history of cancelling cancel again.
    rnd = random.Random(7)
    folios, lines = [], []
    for fid in range(1, 3001):
        guest = rnd.randrange(1, 300)
        flaky = guest % 3 == 0
        state = "cancel" if rnd.random() < (0.8 if flaky else 0.05) else "done"
        if fid > 2500:
            state = rnd.choice(["draft", "sale"])
        cin = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 20000))
        folios.append((fid, f"F{fid}", guest, 1, cin, cin + dt.timedelta(days=2), 2, state,
                       "no", "manual", None, None, "COP", [], None))
    folio = spark.createDataFrame(folios, read_schema("folio"))
    folio_line = spark.createDataFrame(lines, read_schema("folio_line"))
    booking = spark.createDataFrame([], read_schema("booking"))
    partner = spark.createDataFrame([(g, f"G{g}") for g in range(1, 300)],
                                    "partner_id long, name string")
    feats = models.folio_features(folio, folio_line, booking, partner).cache()
    train, test = models.held_out(feats)
    model = models.fit(train)
    assert models.area_under_roc(model, test) > 0.8
    scores = models.score_open(model, feats)
    assert scores.count() == 500
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_risk_ignores_booking_status_and_later_stays(spark, sf0001):
    t = Tables(spark, sf0001)
    feats = models.folio_features(t.folio, t.folio_line, t.booking, t.partner)
    blank = t.booking.withColumn("status", F.lit(None).cast("string"))
    open_state = F.when(F.col("state").isin(*models.CLOSED), F.col("state")).otherwise("sent")
    other = models.folio_features(t.folio.withColumn("state", open_state), t.folio_line, blank, t.partner)
    assert feats.count() == t.folio.count()
    assert feats.drop("state").exceptAll(other.drop("state")).isEmpty()

    day = dt.datetime(2024, 5, 1, 15)
    # Made-up stays of one guest, by days after the first: the third begins before the second is over.
    stays = [(1, 0, 2, "cancel"), (2, 5, 9, "done"), (3, 8, 10, "cancel"), (4, 20, 21, "sale"), (5, 30, None, None)]
    folio = spark.createDataFrame(
        [(i, 7, day + dt.timedelta(days=a), b and day + dt.timedelta(days=b), s) for i, a, b, s in stays],
        "folio_id long, partner_id long, checkin_date timestamp_ntz, checkout_date timestamp_ntz, state string")
    history = models.guest_history(folio, spark.createDataFrame([(7,), (7,)], "partner_id long"))
    past = {(r.day - day.date()).days: (r.past_stays, r.past_cancels, r.known) for r in history.collect()}
    assert [past[a] for _, a, _, _ in stays] == [
        (0, 0, 1.0), (1, 1, 1.0), (1, 1, 1.0), (3, 2, 1.0), (3, 2, 1.0)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udf_and_no_nested_loop_join(spark, sf001):
    for df in (
        availability_jobs.double_booked_pairs(spark, sf001),
        availability_jobs.extension_conflicts(spark, sf001),
        availability_jobs.booking_blocks(spark, sf001),
        billing_jobs.owing_folios(spark, sf001),
        billing_jobs.receivables_rollup(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_owing_folios_scan_is_pruned(spark, sf001):
    plan = _plan(billing_jobs.owing_folios(spark, sf001))
    assert "ReadSchema: struct<folio_id:bigint,amount:decimal(18,2)>" in plan
    assert "PushedFilters: [IsNotNull(folio_id)]" in plan


def test_data_root_is_set():
    assert os.path.isdir(f"{data_root()}/sf0.01")


def test_integrity_report_quarantines_orphans(spark):
    from decimal import Decimal

    from stayledger.plans import reports as report_jobs
    from stayledger.sources.tables import SCHEMAS

    folder = tempfile.mkdtemp(prefix="integrity-case-")
    stay = dt.datetime(2024, 1, 10, 15)
    rows = {
        "company": [(1, "C", 0, "COP")],
        "hotel": [(1, 1, "H1", "Hotel", None), (2, 9, "H2", "Orphan company", None)],
        "room": [(1, 101, 1, "101", "Doble", 1, 2, Decimal("1.00"), None, None)],
        "partner": [(1, "Guest", None, None, None, None, None, None, None, None, None)],
        "folio": [(1, "F1", 1, 1, stay, stay, 0, "sale", "no", "manual", Decimal("0"),
                   Decimal("0"), "COP", [], None)],
        "folio_line": [],
        "booking": [(1, 1, 1, stay, stay, None), (2, 7, 8, stay, stay, None)],
        "payment": [(1, 1, 1, 1, None, "customer", "inbound", "Bank", Decimal("1"), "COP",
                     dt.date(2024, 1, 1), "posted", None, 1),
                    (2, 5, 1, 1, None, "customer", "inbound", "Bank", Decimal("1"), "COP",
                     dt.date(2024, 1, 1), "posted", None, 1)],
        "move_line": [(1, 3, 1, Decimal("1"), Decimal("0"))],
        "vehicle": [],
        "invoice": [],
        "desk_event": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    report = {r.relation: (r.set_rows, r.orphans)
              for r in report_jobs.data_integrity_report(spark, folder).collect()}
    assert len(report) == 16
    assert report["hotel.company_id"] == (2, 1)
    assert report["booking.room_id"] == (2, 1) and report["booking.folio_id"] == (2, 1)
    assert report["payment.folio_id"] == (2, 1)
    assert report["move_line.payment_id"] == (1, 1)
    assert report["invoice.vehicle_id"] == (0, 0)
    from stayledger.session import work_dir

    base = f"{work_dir(spark).removeprefix('file:')}/data_integrity_report"
    run = sorted(os.listdir(base), key=lambda n: os.path.getmtime(f"{base}/{n}"))[-1]
    quarantined = spark.read.parquet(f"{base}/{run}/quarantine/rows")
    got = {(r.relation, r.row_key) for r in quarantined.collect()}
    assert got == {("hotel.company_id", 2), ("booking.room_id", 2), ("booking.folio_id", 2),
                   ("payment.folio_id", 2), ("move_line.payment_id", 1)}


def test_receipt_documents_per_language(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="receipts-") + "/run"
    out = runs.payment_receipt_run(spark, sf001, run_dir=run_dir)
    docs = spark.read.json(f"{run_dir}/receipts")
    assert docs.count() == out.count() == 2 * read_table(spark, sf001, "payment").count()
    by_lang = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    want = {r.lang: r["count"] for r in out.groupBy("lang").count().collect()}
    assert by_lang == want
    posted = spark.read.parquet(f"{run_dir}/payment")
    assert posted.where(F.col("state") == "draft").count() == 0


def test_link_job_writes_table_and_rerun_adds_nothing(spark, sf001):
    first = billing_jobs.link_payments_to_invoices(spark, sf001)
    again = billing_jobs.link_payments_to_invoices(spark, sf001, earlier=first)
    assert spark_rows(first) == spark_rows(again)
    assert first.count() > 0


def test_partial_checkout_leaves_other_rows_unchanged(spark, sf001):
    folio = read_table(spark, sf001, "folio")
    line = read_table(spark, sf001, "folio_line")
    ids = folio.where(F.col("checkout_date").isNotNull()).orderBy("folio_id").limit(3).select(
        "folio_id")
    picked = {r.folio_id for r in ids.collect()}
    run_dir = tempfile.mkdtemp(prefix="partial-checkout-") + "/run"
    out = runs.checkout_run(spark, sf001, ids=ids, now=dt.datetime(2026, 12, 31, 10),
                            run_dir=run_dir)
    assert {r.folio_id for r in out.collect()} == picked
    new_folio = spark.read.parquet(f"{run_dir}/folio")
    others = F.col("folio_id").isin(*picked)
    assert spark_rows(new_folio.where(~others)) == spark_rows(folio.where(~others))
    assert new_folio.where(others & (F.col("hotel_policy") != "picking")).count() == 0
    new_line = spark.read.parquet(f"{run_dir}/folio_line")
    assert spark_rows(new_line.where(~others)) == spark_rows(line.where(~others))
