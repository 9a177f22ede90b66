"""Hand-worked cases of the front-desk rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.functions import timezones as tz
from stayledger.functions.stay import billable_days, intervals_collide
from stayledger.operators import availability, billing, lifecycle, rooms
from stayledger.operators.billing import company_currency_amount

T0 = dt.datetime(2024, 1, 10, 15, 0, 0)

DAY_CASES = [
    (0, 0, 0), (1, 0, 1), (86_400, 0, 1), (86_400, 2, 1), (86_401, 0, 2),
    (93_599, 2, 2), (93_600, 2, 3), (82_800, 2, 2), (-3_600, 0, 0), (-3_600, 2, 1),
    (-90_000, 0, -1),
]


def test_billable_days_table(spark):
    rows = [(T0, T0 + dt.timedelta(seconds=s), h, want) for s, h, want in DAY_CASES]
    rows.append((T0, None, 2, 0))
    rows.append((None, T0, None, 0))
    df = spark.createDataFrame(rows, "cin timestamp_ntz, cout timestamp_ntz, h int, want int")
    got = df.select(billable_days(F.col("cin"), F.col("cout"), F.col("h")).alias("d"),
                    "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_one_more_day_adds_one(spark):
    rows = [(T0, T0 + dt.timedelta(seconds=s), h) for s, h, _ in DAY_CASES]
    df = spark.createDataFrame(rows, "cin timestamp_ntz, cout timestamp_ntz, h int")
    later = F.col("cout") + F.expr("INTERVAL 86400 SECONDS")
    got = df.select((billable_days(F.col("cin"), later, F.col("h"))
                     - billable_days(F.col("cin"), F.col("cout"), F.col("h"))).alias("x"))
    assert {r.x for r in got.collect()} == {1}


def _ts(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


AVAILABILITY_CASES = [
    (None, None, None, True),
    (_ts(8, 15), _ts(10, 14, 59, 59), "sale", True),
    (_ts(8, 15), _ts(10, 15), "sale", False),
    (_ts(12, 13), _ts(14, 13), "sale", False),
    (_ts(11, 8), _ts(11, 20), "sale", False),
    (_ts(1, 0), _ts(20, 0), "sale", False),
    (_ts(1, 0), _ts(20, 0), "cancel", True),
    (_ts(1, 0), _ts(20, 0), None, False),
]


def test_available_rooms_table(spark):
    room_rows, booking_rows = [], []
    for i, (s, e, status, _) in enumerate(AVAILABILITY_CASES, start=1):
        room_rows.append((i, 100 + i, 1, f"R{i}"))
        if s is not None:
            booking_rows.append((i, i, s, e, status))
    room = spark.createDataFrame(room_rows, "room_id long, product_id long, hotel_id long, "
                                            "name string")
    booking = spark.createDataFrame(
        booking_rows, "booking_id long, room_id long, check_in timestamp_ntz, "
                      "check_out timestamp_ntz, status string")
    req_in = F.lit("2024-01-10 15:00:00").cast("timestamp_ntz")
    req_out = F.lit("2024-01-12 13:00:00").cast("timestamp_ntz")
    free = {r.room_id for r in
            availability.available_rooms(room, booking, req_in, req_out).collect()}
    want = {i for i, c in enumerate(AVAILABILITY_CASES, start=1) if c[3]}
    assert free == want
    # Available and blocked rooms partition the candidates.
    blocked = {r.room_id for r in availability.blocked_rooms(booking, req_in, req_out).collect()}
    assert free | blocked == set(range(1, len(AVAILABILITY_CASES) + 1))
    assert not free & blocked


def test_inverted_interval_collides_only_through_its_ends(spark):
    df = spark.createDataFrame([
        # inverted [12th, 10th] against [10th 12:00, 11th]: no endpoint inside -> False
        (_ts(12, 0), _ts(10, 0), _ts(10, 12), _ts(11, 0), False),
        # inverted, its end (10th) inside [9th, 10th 12:00] -> True
        (_ts(12, 0), _ts(10, 0), _ts(9, 0), _ts(10, 12), True),
        # two inverted intervals never collide
        (_ts(12, 0), _ts(10, 0), _ts(12, 0), _ts(10, 0), False),
    ], "a_s timestamp_ntz, a_e timestamp_ntz, b_s timestamp_ntz, b_e timestamp_ntz, want boolean")
    got = df.select(intervals_collide(F.col("a_s"), F.col("a_e"), F.col("b_s"), F.col("b_e"))
                    .alias("c"), "want").collect()
    assert [r.c for r in got] == [r.want for r in got]


MONEY_CASES = [
    ([], Decimal("119.00")),
    ([("50.00", "posted", "inbound"), ("20.00", "draft", "inbound")], Decimal("49.00")),
    ([("50.00", "posted", "inbound"), ("50.00", "posted", "outbound")], Decimal("19.00")),
    ([("119.00", "posted", "inbound")], Decimal("0.00")),
    ([("150.00", "posted", "inbound")], Decimal("-31.00")),
]


def test_balance_table(spark):
    folios, payments = [], []
    pid = 0
    for fid, (pays, _) in enumerate(MONEY_CASES, start=1):
        folios.append((fid, f"F{fid}", 7, Decimal("100.00"), Decimal("19.00")))
        for amount, state, kind in pays:
            pid += 1
            payments.append((pid, fid, Decimal(amount), state, kind))
    folio = spark.createDataFrame(folios, "folio_id long, name string, partner_id long, "
                                          "amount_untaxed decimal(18,2), amount_tax decimal(18,2)")
    payment = spark.createDataFrame(payments, "payment_id long, folio_id long, "
                                              "amount decimal(18,2), state string, "
                                              "payment_type string")
    got = {r.folio_id: r for r in billing.folio_balance(folio, payment).collect()}
    for fid, (_, want) in enumerate(MONEY_CASES, start=1):
        assert got[fid].amount_balance == want
        assert got[fid].amount_balance + got[fid].amount_payments == got[fid].amount_total
    owing = {r.folio_id for r in billing.owing_folios(folio, payment).collect()}
    assert owing == {1, 2, 3}


def test_company_amount_from_last_item(spark):
    payment = spark.createDataFrame([
        (1, 1, "USD"), (2, 1, "USD"), (3, 1, "USD"), (4, 1, "COP"), (5, 99, "COP"),
    ], "payment_id long, company_id long, currency string")
    company = spark.createDataFrame([(1, "C", 0, "COP")],
                                    "company_id long, name string, additional_hours int, "
                                    "currency string")
    move_line = spark.createDataFrame([
        (1, 1, 1, Decimal("100"), Decimal("0")), (2, 1, 2, Decimal("0"), Decimal("101")),
        (3, 2, 1, Decimal("50"), Decimal("0")),
    ], "move_line_id long, payment_id long, seq int, debit decimal(18,2), credit decimal(18,2)")
    got = {r.payment_id: r.company_amount
           for r in company_currency_amount(payment, company, move_line).collect()}
    assert got == {1: Decimal("101.00"), 2: Decimal("50.00"), 3: Decimal("0.00"), 4: None,
                   5: Decimal("0.00")}


TZ_CASES = [
    ("2019-1-23 13:0:0", "America/Bogota", "2019-01-23 18:00:00"),
    ("2019-11-3 1:30:0", "America/New_York", "2019-11-03 05:30:00"),
    ("2019-3-10 2:30:0", "America/New_York", "2019-03-10 06:30:00"),
    ("2019-01-23 13:00:00", "Mars/Base", "2019-01-23 13:00:00"),
    ("2019-1-23 13:0:0", None, "2019-01-23 13:00:00"),
    ("junk", "America/Bogota", "junk"),
    ("", "America/Bogota", None),
]


@pytest.mark.parametrize("keep", [True, False])
def test_local_to_utc_table(spark, keep):
    df = spark.createDataFrame([(s, z) for s, z, _ in TZ_CASES], "src string, tz string")
    got = [r.u for r in df.select(
        tz.local_text_to_utc_text(F.col("src"), F.col("tz"), keep).alias("u")).collect()]
    want = [w if (keep or w != "junk") else None for _, _, w in TZ_CASES]
    assert got == want


def test_default_checkin_and_checkout(spark):
    df = spark.createDataFrame([("America/Bogota",), (None,), ("Mars/Base",)], "tz string")
    now = F.lit("2019-01-23 09:00:00").cast("timestamp_ntz")
    got = df.select(tz.default_checkin_at(now, F.col("tz")).alias("i"),
                    tz.default_checkout_at(now, F.col("tz")).alias("o")).collect()
    assert got[0].i == dt.datetime(2019, 1, 23, 14, 20)
    assert got[0].o == dt.datetime(2019, 1, 24, 18, 0)
    assert got[1].i == dt.datetime(2019, 1, 23, 9, 20)
    assert got[2].o == dt.datetime(2019, 1, 24, 13, 0)


def test_action_flags_cancelled_but_not_out_can_extend(spark):
    folio = spark.createDataFrame([
        (1, "cancel", "to invoice", "manual"), (2, "done", "invoiced", "picking"),
        (3, "draft", None, None), (4, None, None, None),
    ], "folio_id long, state string, invoice_status string, hotel_policy string")
    got = {r.folio_id: r for r in lifecycle.folio_action_flags(folio).collect()}
    assert got[1].can_extend and not got[1].can_pay and not got[1].can_checkout
    assert not got[2].can_extend and not got[2].can_order
    assert got[3].can_print and got[3].can_pay and not got[3].can_checkout
    assert got[4].can_checkout and not got[4].can_print


def test_mark_rooms_dirty_matches_names_and_is_idempotent(spark):
    room = spark.createDataFrame([
        (1, 101, 1, "204", "available", 0), (2, 102, 2, "204", None, None),
        (3, 103, 1, "204 ", "occupied", 5), (4, 104, 2, "301", "occupied", 3),
    ], "room_id long, product_id long, hotel_id long, name string, status string, color int")
    line = spark.createDataFrame([(1, 10, "room", 101), (2, 11, "service", 104)],
                                 "line_id long, folio_id long, line_type string, product_id long")
    ids = spark.createDataFrame([(10,), (11,)], "folio_id long")
    once = rooms.mark_rooms_dirty(room, line, ids)
    got = {r.room_id: (r.status, r.color) for r in once.collect()}
    assert got == {1: ("dirty", 7), 2: ("dirty", 7), 3: ("occupied", 5), 4: ("occupied", 3)}
    twice = {r.room_id: (r.status, r.color)
             for r in rooms.mark_rooms_dirty(once, line, ids).collect()}
    assert twice == got


def test_advance_room_status_cycle(spark):
    room = spark.createDataFrame([(1, "available"), (2, None), (3, "occupied"), (4, "dirty"),
                                  (5, "odd"), (6, "available")], "room_id long, status string")
    ids = spark.createDataFrame([(i,) for i in range(1, 6)], "room_id long")
    got = {r.room_id: r.status for r in rooms.advance_room_status(room, ids).collect()}
    assert got == {1: "occupied", 2: "occupied", 3: "available", 4: "available", 5: "odd",
                   6: "available"}


def test_settlement_due_proposes_positive_balances(spark):
    folios = [(i, f"F{i}", 7 if i != 3 else None, Decimal("100.00"), Decimal("19.00"))
              for i in range(1, 6)]
    folio = spark.createDataFrame(folios, "folio_id long, name string, partner_id long, "
                                          "amount_untaxed decimal(18,2), amount_tax decimal(18,2)")
    payment = spark.createDataFrame([
        (1, 2, Decimal("50.00")), (2, 2, Decimal("20.00")), (3, 4, Decimal("119.00")),
        (4, 5, Decimal("150.00"))], "payment_id long, folio_id long, amount decimal(18,2)")
    ids = spark.createDataFrame([(i,) for i in range(1, 6)], "folio_id long")
    got = {r.folio_id: r.amount for r in lifecycle.settlement_due(folio, payment, ids).collect()}
    assert got == {1: Decimal("119.00"), 2: Decimal("49.00"), 3: Decimal("119.00")}


def test_post_payments_is_idempotent_and_registration_marks_drafts(spark):
    payment = spark.createDataFrame([(1, "draft"), (2, "posted"), (3, "draft"), (4, None)],
                                    "payment_id long, state string")
    ids = spark.createDataFrame([(1,), (2,), (4,), (1,)], "payment_id long")
    once = lifecycle.post_payments(payment, ids)
    got = {r.payment_id: r.state for r in once.collect()}
    assert got == {1: "posted", 2: "posted", 3: "draft", 4: None}
    assert {r.payment_id: r.state for r in lifecycle.post_payments(once, ids).collect()} == got
    folio = spark.createDataFrame([(1, "draft"), (2, "sale"), (3, "draft")],
                                  "folio_id long, state string")
    fids = spark.createDataFrame([(1,), (2,)], "folio_id long")
    sent = {r.folio_id: r.state for r in lifecycle.mark_registration_sent(folio, fids).collect()}
    assert sent == {1: "sent", 2: "sale", 3: "draft"}


def test_adult_count(spark):
    folio = spark.createDataFrame([(1, []), (2, [5, 6]), (3, [5, 5]), (4, None)],
                                  "folio_id long, companion_ids array<long>")
    got = {r.folio_id: r.adults for r in lifecycle.adult_count(folio).collect()}
    assert got == {1: 1, 2: 3, 3: 2, 4: 1}


def test_guest_dedup_matches_people_across_spellings(spark):
    from stayledger.operators.guests import guest_dedup

    # Made-up guests: the same person typed three ways, plus near misses.
    composed = "Jos\u00e9 P\u00e9rez"
    decomposed = "Jose\u0301 Pe\u0301rez"
    assert composed != decomposed
    partner = spark.createDataFrame([
        (1, composed, "1.234.567", "jose@example.com"),
        (2, "  " + decomposed.upper() + " ", "1234567", "JOSE@example.com "),
        (3, "José  Pérez", "1234567", "jose@example.com"),
        (4, composed, "7654321", "jose@example.com"),
        (5, composed, None, "jose@example.com"),
    ], "partner_id long, name string, vat string, email string")
    got = {r.partner_id: (r.person_id, r.records) for r in guest_dedup(partner).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_local_to_utc_formats(spark):
    df = spark.createDataFrame([("23/01/2019 13:00", "America/Bogota"), ("x", "UTC"), ("", "UTC")],
                               "src string, tz string")
    custom = [r.u for r in df.select(tz.local_text_to_utc_text(
        F.col("src"), F.col("tz"), True, "dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm").alias("u")
    ).collect()]
    assert custom == ["2019-01-23T18:00", "x", None]
    missing = [r.u for r in df.select(tz.local_text_to_utc_text(
        F.col("src"), F.col("tz"), True, None, "yyyy").alias("u")).collect()]
    assert missing == ["23/01/2019 13:00", "x", None]


def test_zones_with_a_fixed_offset_are_shifted(spark):
    from stayledger.functions.timezones import wall_clock_to_utc

    noon = dt.datetime(2025, 7, 1, 12)
    zones = {"EST": 17, "MST": 19, "HST": 22, "America/New_York": 16, "No/Where": 12, None: 12}
    df = spark.createDataFrame([(z, noon) for z in zones], "tz string, at timestamp_ntz")
    shifted = df.select("tz", wall_clock_to_utc(F.col("at"), F.col("tz")).alias("utc"))
    assert {r.tz: r.utc.hour for r in shifted.collect()} == zones


def test_labels_in_each_language(spark):
    from stayledger.operators.reports import DOCUMENT_LABELS, label_catalog, localize_labels

    partner = spark.createDataFrame([(1, "es_CO"), (2, "es_CO"), (3, "en_US"), (4, None), (5, "fr_BE")],
                                    "partner_id long, lang string")
    own = spark.createDataFrame([("es_CO", "Notes", "Notas locales")], "lang string, label string, text string")
    rows = localize_labels(partner, label_catalog(spark).unionByName(own)).collect()
    assert len(rows) == 4 * len(DOCUMENT_LABELS)
    got = {(r.lang, r.label): (r.text, r.translated) for r in rows}
    assert got["es_CO", "Notes"] == ("Notas locales", True) and got["es_CO", "Check In"] == ("Llegada", True)
    assert got["fr_BE", "Check Out"] == ("Départ", True) and got[None, "Notes"] == ("Notes", False)
    assert got["en_US", "Balance"] == ("Balance", False)


def test_money_as_text(spark):
    from stayledger.functions.money import display_amount

    df = spark.sql("SELECT * FROM VALUES (1234.5BD, 'COP'), (-0.07BD, 'USD'), (0BD, NULL), (NULL, 'EUR') AS t(a, c)")
    shown = df.select("c", display_amount(F.col("a").cast("decimal(18,2)"), F.col("c")).alias("text")).collect()
    assert {r.c: (r.text or "").strip() for r in shown} == {
        "COP": "1,234.50 COP", "USD": "-0.07 USD", None: "0.00", "EUR": ""}


def test_extended_lines_keep_their_checkin(spark):
    from stayledger.operators.stay_changes import redated_lines

    now, out = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 8)
    lines = spark.createDataFrame(
        [(1, 7, None, None, 1), (1, 7, None, None, 1), (2, 7, dt.datetime(2025, 1, 7), None, 9), (3, 8, None, None, 4)],
        "line_id long, folio_id long, checkin_date timestamp_ntz, checkout_date timestamp_ntz, qty int")
    moves = spark.createDataFrame([(7, out, 0)], "folio_id long, new_checkout timestamp_ntz, additional_hours int")
    rows = redated_lines(lines, moves, F.lit(now).cast("timestamp_ntz")).orderBy("line_id").collect()
    assert [(r.line_id, r.checkin_date, r.checkout_date, r.qty) for r in rows] == [
        (1, None, out, 3), (2, dt.datetime(2025, 1, 7), out, 1)]


def test_cycles_of_copy_links_are_an_error(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "source_folio_id long, copy_folio_id long")
    with pytest.raises(ValueError, match="cycle"):
        lifecycle.resolve_chains(links, max_rounds=3)
