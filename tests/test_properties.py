"""Property checks: the billable-days rule against a plain Python statement of it,
and the declared schemas against the table files."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from stayledger.functions.stay import billable_days
from stayledger.sources.tables import SCHEMAS, TABLES, read_table

START = dt.datetime(2024, 6, 1, 12, 0, 0)


def days_by_timedelta(seconds: int, hours: int | None) -> int:
    """Billable days from Python's day/second split of the stay."""
    dur = dt.timedelta(seconds=seconds)
    days = dur.days if dur.seconds == 0 else dur.days + 1
    h = hours or 0
    if h > 0 and dur.seconds // 3600 >= h:
        days += 1
    return days


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-40 * 86_400, 40 * 86_400),
                          st.one_of(st.none(), st.integers(0, 30))),
                min_size=50, max_size=200))
def test_billable_days_match_timedelta_rule(spark, cases):
    rows = [(START, START + dt.timedelta(seconds=s), h) for s, h in cases]
    df = spark.createDataFrame(rows, "cin timestamp_ntz, cout timestamp_ntz, h int")
    got = [r.d for r in df.select(
        billable_days(F.col("cin"), F.col("cout"), F.col("h")).alias("d")).collect()]
    assert got == [days_by_timedelta(s, h) for s, h in cases]


def test_declared_schemas_match_files(spark):
    folder = f"{data_root()}/sf0.01"
    for name in TABLES:
        file_names = pq.read_schema(f"{folder}/{name}.parquet").names
        assert file_names == SCHEMAS[name].fieldNames(), name
        df = read_table(spark, folder, name)
        assert df.limit(5).count() >= 0


def test_scaled_conf_sizes_partitions():
    from stayledger.session import scaled_conf

    big = scaled_conf(100 << 40, cores=8000)
    tasks = (100 << 40) // int(big["spark.sql.files.maxPartitionBytes"])
    blocks = tasks * int(big["spark.sql.shuffle.partitions"])
    assert (10 << 40) / blocks > 4_000  # bytes in each shuffled block, on average
    small = scaled_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_hot_folio_totals_stay_exact_under_skew_splitting(spark):
    import random
    from decimal import Decimal

    from stayledger.operators import billing

    # Made-up folios: folio 1 holds a third of all lines and payments.
    rnd = random.Random(11)
    folios = [(f, Decimal("100.00"), Decimal("19.00")) for f in range(1, 401)]
    lines, payments = [], []
    for i in range(6000):
        fid = 1 if i % 3 == 0 else rnd.randrange(2, 401)
        lines.append((i, fid, rnd.randrange(1, 4), Decimal(rnd.randrange(100, 99999)) / 100,
                      rnd.choice([None, Decimal("0.1900"), Decimal("0.0800")])))
        payments.append((i, fid, Decimal(rnd.randrange(100, 9999)) / 100))
    lines += lines[:50]  # repeated export rows count once
    folio = spark.createDataFrame(folios, "folio_id long, amount_untaxed decimal(18,2), "
                                          "amount_tax decimal(18,2)")
    line = spark.createDataFrame(lines, "line_id long, folio_id long, qty int, "
                                        "price_unit decimal(18,2), tax_rate decimal(5,4)")
    payment = spark.createDataFrame(payments, "payment_id long, folio_id long, "
                                              "amount decimal(18,2)")
    keys = ["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        spark.conf.set(keys[0], "1k")
        spark.conf.set(keys[1], "1k")
        spark.conf.set(keys[2], "-1")
        got = {r.folio_id: (r.amount_untaxed, r.amount_tax, r.amount_payments)
               for r in billing.refresh_folio_totals(folio, line, payment).collect()}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    cents = Decimal("0.01")
    want = {f: [Decimal("0"), Decimal("0"), Decimal("0")] for f, _, _ in folios}
    for _, fid, qty, price, rate in lines[:6000]:
        sub = (qty * price).quantize(cents)
        want[fid][0] += sub
        want[fid][1] += (sub * (rate or 0)).quantize(cents, rounding="ROUND_HALF_UP")
    for _, fid, amount in payments:
        want[fid][2] += amount
    assert got == {f: tuple(v) for f, v in want.items()}


def test_cli_lists_and_runs_a_job(spark, tmp_path):
    from stayledger.cli import jobs, main

    assert "owing_folios" in jobs() and "stream_folio_balance" in jobs()
    out = str(tmp_path / "owing")
    assert main(["owing_folios", f"{data_root()}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).dropDuplicates(
        ["folio_id"]).count() > 0
