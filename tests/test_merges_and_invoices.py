"""Laws of merging guest records and of invoicing folios."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stayledger.operators import guests as ops
from stayledger.plans.guests import guest_merge_run
from stayledger.plans.runs import folio_invoice_run
from stayledger.sources.tables import SCHEMAS, TABLES


def after(run_dir: str, before: str) -> str:
    """A data folder with the snapshots of a run in place of the tables it changed."""
    folder = tempfile.mkdtemp(prefix="after-run-")
    for name in TABLES:
        new = f"{run_dir}/{name}"
        os.symlink(new if os.path.isdir(new) else f"{before}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_second_merge_absorbs_nothing(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="merge-") + "/run"
    absorbed = guest_merge_run(spark, sf001, run_dir=run_dir)
    assert absorbed.count() > 0
    assert guest_merge_run(spark, after(run_dir, sf001)).count() == 0


def test_merge_keeps_fields_and_references(spark):
    # Made-up guests: 2 and 3 are records of guest 1, 4 has no email.
    blank = dict.fromkeys(SCHEMAS["partner"].names)
    guests = [blank | row for row in (
        {"partner_id": 1, "name": "José Paz", "vat": "12.3-a", "email": "J@x.org", "city": " "},
        {"partner_id": 2, "name": "\tJOSÉ PAZ ", "vat": "123A", "email": "j@x.org", "phone": "5"},
        {"partner_id": 3, "name": "josé paz", "vat": "123 a", "email": " j@x.org", "phone": "6", "city": "Cali"},
        {"partner_id": 4, "name": "José Paz", "vat": "123A", "email": " "})]
    partner = spark.createDataFrame([tuple(g[c] for c in blank) for g in guests], SCHEMAS["partner"])
    absorbed = ops.absorbed_partners(partner).cache()
    assert {tuple(r) for r in absorbed.collect()} == {(2, 1), (3, 1)}
    left = {r.partner_id: r for r in ops.merge_partners(partner, absorbed).collect()}
    assert set(left) == {1, 4} and (left[1].phone, left[1].city, left[1].vat) == ("5", "Cali", "12.3-a")
    folio = spark.createDataFrame([(1, [3, 4, 2]), (2, [4, 9]), (3, [])], "folio_id long, companion_ids array<long>")
    moved = {r.folio_id: r.companion_ids for r in ops.repoint_companions(folio, absorbed).collect()}
    assert moved == {1: [1, 4], 2: [4, 9], 3: []}


def test_second_invoicing_makes_no_invoice(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="invoicing-") + "/run"
    first = folio_invoice_run(spark, sf001, run_dir=run_dir)
    made = first.where(F.col("invoice_id").isNotNull())
    invoice = spark.read.parquet(f"{run_dir}/invoice")
    assert made.count() > 0
    assert invoice.select("invoice_id").distinct().count() == invoice.count()
    links = spark.read.parquet(f"{run_dir}/payment_invoice")
    assert links.count() == made.agg(F.sum("payments")).first()[0]
    lines = spark.read.parquet(f"{run_dir}/invoice_line")
    assert lines.count() == made.agg(F.sum("lines")).first()[0]
    again = folio_invoice_run(spark, after(run_dir, sf001), links=links)
    assert again.where(F.col("invoice_id").isNotNull()).count() == 0
