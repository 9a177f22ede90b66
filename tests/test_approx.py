"""Approximate guest counts and stay quantiles against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stayledger.functions.stay import billable_days
from stayledger.operators.stays import with_threshold
from stayledger.plans import analytics
from stayledger.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_guests_within_bound(spark, folder):
    path = f"{data_root()}/{folder}"
    got = {(r.hotel_id, r.month): r for r in analytics.approx_distinct_guests(spark, path).collect()}
    folio = read_table(spark, path, "folio").where(
        F.col("hotel_id").isNotNull() & F.col("checkin_date").isNotNull())
    exact_guests = defaultdict(set)
    exact_folios = defaultdict(int)
    for r in folio.select("hotel_id", F.trunc(F.to_date("checkin_date"), "month").alias("m"),
                          "partner_id", "companion_ids").toLocalIterator():
        key = (r.hotel_id, r.m)
        exact_folios[key] += 1
        if r.partner_id is not None:
            exact_guests[key].add(r.partner_id)
        exact_guests[key].update(r.companion_ids or [])
    assert set(got) == set(exact_folios)
    for key, n in exact_folios.items():
        assert got[key].folios == n
        exact = len(exact_guests[key])
        bound = 2 if exact < 40 else 0.05 * exact
        assert abs(got[key].guests - exact) <= bound, (key, got[key].guests, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stay_quantiles_within_rank_bound(spark, folder):
    path = f"{data_root()}/{folder}"
    got = {r.hotel_id: r for r in analytics.approx_stay_quantiles(spark, path).collect()}
    folio = read_table(spark, path, "folio").where(
        F.col("hotel_id").isNotNull() & F.col("checkin_date").isNotNull()
        & F.col("checkout_date").isNotNull())
    f = with_threshold(folio, read_table(spark, path, "hotel"), read_table(spark, path, "company"))
    days = defaultdict(list)
    for r in f.select("hotel_id", billable_days(F.col("checkin_date"), F.col("checkout_date"),
                                                F.col("additional_hours")).alias("d")
                      ).toLocalIterator():
        days[r.hotel_id].append(r.d)
    assert set(got) == set(days)
    for hotel, values in days.items():
        values.sort()
        n = len(values)
        assert got[hotel].stays == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, got[hotel].p50), (0.9, got[hotel].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (hotel, q)
