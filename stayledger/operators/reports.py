"""Report datasets: first room line, companions, labels, totals, arrivals,
registration cards, receipts, invoice cards and integrity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.functions.money import MONEY_TYPE, TOTAL_TYPE, display_amount, line_tax
from stayledger.operators.billing import with_balance, with_company_amount
from stayledger.sources.literals import literal_rows

ROOM_PREFIX = "Habitación: "

# Fixed labels printed on guest documents, and default translations. Labels and
# languages without an entry print in English.
DOCUMENT_LABELS = (
    "Register Payment", "Print and Confirm", "Print", "Folio No", "Guest Name",
    "Customer Name", "Check In", "Check Out", "Room No", "Room rate", "Notes",
    "Total amount", "Amount Untaxed", "Amount Tax", "Balance", "Payment Date",
)
TRANSLATIONS = {
    "es": ("Registrar un pago", "Imprimir y confirmar", "Imprimir", "N.º de folio", "Huésped",
           "Cliente", "Llegada", "Salida", "N.º de habitación", "Precio por noche", "Observaciones",
           "Importe total", "Importe sin impuestos", "Impuestos", "Saldo", "Fecha de pago"),
    "fr": ("Enregistrer un paiement", "Imprimer et confirmer", "Imprimer", "N° de dossier", "Hôte",
           "Client", "Arrivée", "Départ", "N° de chambre", "Prix par nuit", "Remarques",
           "Montant total", "Montant hors taxes", "Taxes", "Solde", "Date de paiement"),
}


def room_names_by_product(room: DataFrame) -> DataFrame:
    """``product_id -> room_name``: the name of the smallest room_id selling it."""
    return room.groupBy("product_id").agg(
        F.min_by("name", "room_id").alias("room_name"))


def first_room_lines(folio_line: DataFrame) -> DataFrame:
    """Per folio, its first room line by (seq, line_id).

    A ``min`` over a struct is a plain aggregate that runs partially on the
    map side, so a folio with very many lines is not one task. Repeated export
    rows are identical, so the minimum needs no de-duplication first.
    """
    lines = folio_line.where(F.col("line_type") == "room")
    first = lines.groupBy("folio_id").agg(F.min(F.struct(
        "seq", "line_id", "product_id", "price_unit")).alias("f"))
    return first.select("folio_id", F.col("f.line_id").alias("line_id"),
                        F.col("f.product_id").alias("product_id"),
                        F.col("f.price_unit").alias("price_unit"))


def first_room_line(folio_line: DataFrame, room: DataFrame) -> DataFrame:
    """The first room line of each folio, with the name of the room it sells."""
    return first_room_lines(folio_line).join(
        room_names_by_product(room), "product_id", "left").select(
        "folio_id", "line_id", "product_id", "price_unit", "room_name")


def companion_roster(folio: DataFrame, partner: DataFrame) -> DataFrame:
    """Each folio's distinct companions with name, country, birthday and id number."""
    c = folio.select("folio_id", F.explode(F.array_distinct("companion_ids")).alias("partner_id"))
    p = partner.select("partner_id", "name", "country", "birthday_date", "vat")
    return c.join(p, "partner_id", "left").select(
        "folio_id", "partner_id", "name", "country", "birthday_date", "vat")


def adults(companion_ids: Column) -> Column:
    """The guest plus the companions, whatever their ages."""
    return (F.lit(1) + F.coalesce(F.size(F.array_distinct(companion_ids)), F.lit(0))).cast("int")


def with_line_labels(invoice_line: DataFrame, room: DataFrame) -> DataFrame:
    """Invoice lines plus ``is_room`` and their print label; lines that sell a room get a prefix."""
    products = room.select("product_id").distinct().withColumn("_room", F.lit(True))
    is_room = F.coalesce("_room", F.lit(False))
    label = F.when(is_room, F.concat(F.lit(ROOM_PREFIX), F.col("name"))).otherwise(F.col("name"))
    return invoice_line.join(products, "product_id", "left").select(
        *[F.col(c) for c in invoice_line.columns], is_room.alias("is_room"), label.alias("label"))


def invoice_line_labels(invoice_line: DataFrame, room: DataFrame) -> DataFrame:
    """The print label of every invoice line."""
    return with_line_labels(invoice_line, room).select("invoice_id", "line_id", "is_room", "label")


def label_catalog(spark: SparkSession) -> DataFrame:
    """(lang, label, text) of the default translations; callers may pass a catalog of their own."""
    rows = [(lang, label, text) for lang, texts in TRANSLATIONS.items()
            for label, text in zip(DOCUMENT_LABELS, texts, strict=True)]
    return literal_rows(spark, rows, T.StructType.fromDDL("lang string, label string, text string"))


def localize_labels(partner: DataFrame, catalog: DataFrame,
                    labels: tuple[str, ...] = DOCUMENT_LABELS) -> DataFrame:
    """Every document label in each language that guests have, else in the source text.

    One row per language and label, (lang, label, text, translated), since guests
    of one language read the same text. A locale such as ``es_CO`` takes the
    catalog's ``es_CO`` entry when present, else the ``es`` one; guests without a
    language read the source text.
    """
    p = partner.select("lang").distinct().withColumn(
        "label", F.explode(F.array(*[F.lit(x) for x in labels])))
    base = F.lower(F.split(F.trim(F.col("lang")), "_").getItem(0))
    exact = catalog.select(F.col("lang").alias("_l1"), F.col("label").alias("_k1"),
                           F.col("text").alias("_t1"))
    by_base = catalog.select(F.col("lang").alias("_l2"), F.col("label").alias("_k2"),
                             F.col("text").alias("_t2"))
    j = (p.join(exact, (F.col("lang") == F.col("_l1")) & (F.col("label") == F.col("_k1")), "left")
         .join(by_base, (base == F.col("_l2")) & (F.col("label") == F.col("_k2")), "left"))
    text = F.coalesce("_t1", "_t2", "label")
    return j.select("lang", "label", text.alias("text"),
                    (F.col("_t1").isNotNull() | F.col("_t2").isNotNull()).alias("translated"))


def folio_total_report(folio: DataFrame, partner: DataFrame, start: Column,
                       end: Column) -> DataFrame:
    """Folios whose stay lies inside ``[start, end]``, plus one net total per currency."""
    f = folio.where((F.col("checkin_date") >= start) & (F.col("checkout_date") <= end)).select(
        "folio_id", "name", "partner_id", "checkin_date", "checkout_date", "currency",
        (F.col("amount_untaxed") + F.col("amount_tax")).cast(TOTAL_TYPE).alias("total"))
    detail = f.join(partner.select("partner_id", F.col("name").alias("customer")),
                    "partner_id", "left").select(
        "folio_id", "name", "customer", "checkin_date", "checkout_date", "currency", "total",
        F.lit(False).alias("is_total"))
    totals = f.groupBy("currency").agg(F.sum("total").cast(TOTAL_TYPE).alias("total")).select(
        F.lit(None).cast("long").alias("folio_id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("customer"),
        F.lit(None).cast("timestamp_ntz").alias("checkin_date"),
        F.lit(None).cast("timestamp_ntz").alias("checkout_date"),
        "currency", "total", F.lit(True).alias("is_total"))
    return detail.unionByName(totals)


def restaurant_order_totals(order_line: DataFrame) -> DataFrame:
    """Subtotal, tax and total per restaurant order charged to a folio.

    ``order_line``: folio_id (the order), line_id, item_qty, item_rate,
    tax_rate. Line tax is rounded half up to cents; a NULL rate is 0.
    """
    sub = F.col("item_qty").cast("decimal(10,0)") * F.col("item_rate")
    l = order_line.select("folio_id", sub.alias("sub"),
                          line_tax(sub, F.col("tax_rate")).alias("tax"))
    g = l.groupBy("folio_id").agg(F.count(F.lit(1)).alias("lines"),
                                  F.sum("sub").alias("subtotal"), F.sum("tax").alias("tax"))
    return g.select("folio_id", "lines", F.col("subtotal").cast(TOTAL_TYPE).alias("subtotal"),
                    F.col("tax").cast(TOTAL_TYPE).alias("tax"),
                    (F.col("subtotal") + F.col("tax")).cast(TOTAL_TYPE).alias("total"))


def daily_arrivals_departures(folio: DataFrame) -> DataFrame:
    """Arrivals, departures and arriving guests per hotel and UTC day (cancelled excluded)."""
    f = folio.where(~F.col("state").eqNullSafe("cancel") & F.col("hotel_id").isNotNull())
    moves = f.select(
        "hotel_id",
        F.explode(F.array(
            F.struct(F.to_date("checkin_date").alias("day"), F.lit(1).alias("a"),
                     F.lit(0).alias("d"), adults(F.col("companion_ids")).alias("g")),
            F.struct(F.to_date("checkout_date").alias("day"), F.lit(0).alias("a"),
                     F.lit(1).alias("d"), F.lit(0).alias("g")),
        )).alias("m"),
    ).where(F.col("m.day").isNotNull())
    return moves.groupBy("hotel_id", F.col("m.day").alias("day")).agg(
        F.sum("m.a").cast("long").alias("arrivals"),
        F.sum("m.d").cast("long").alias("departures"),
        F.sum("m.g").cast("long").alias("arriving_guests"))


def registration_cards(folio: DataFrame, folio_line: DataFrame, partner: DataFrame,
                       room: DataFrame) -> DataFrame:
    """One card per folio: guest, stay, first room and rate, number of adults."""
    p = partner.select(F.col("partner_id"), F.col("name").alias("guest_name"), "country",
                       "birthday_date", "vat", "street", "city", "phone", "email", "lang")
    theirs = folio_line.join(folio.select("folio_id").distinct(), "folio_id", "left_semi")
    first = first_room_line(theirs, room).select(
        "folio_id", "room_name", F.col("price_unit").alias("rate"))
    j = folio.join(p, "partner_id", "left").join(first, "folio_id", "left")
    return j.select(
        "folio_id", F.col("name").alias("folio_name"), "state", "guest_name", "country",
        "birthday_date", "vat", "street", "city", "phone", "email", "lang", "notes",
        "room_name", "rate", adults(F.col("companion_ids")).alias("adults"),
        "checkin_date", "checkout_date", F.col("duration").alias("days"))


def payment_receipts(payment: DataFrame, folio: DataFrame, partner: DataFrame,
                     company: DataFrame, move_line: DataFrame,
                     all_payments: DataFrame | None = None) -> DataFrame:
    """Receipt data of each payment, in two copies (guest and hotel).

    Folio amounts are shown unconverted; the balance is the folio's current
    one over ``all_payments`` (the whole payment table; defaults to
    ``payment``).
    """
    pay_all = payment if all_payments is None else all_payments
    # Balances only for the folios these payments belong to.
    theirs = payment.where(F.col("folio_id").isNotNull()).select("folio_id").distinct()
    pay_all = pay_all.join(theirs, "folio_id", "left_semi")
    bal = with_balance(folio.join(theirs, "folio_id", "left_semi").select(
        "folio_id", F.col("name").alias("folio_name"), "amount_untaxed", "amount_tax"),
        pay_all).select(
        "folio_id", "folio_name", "amount_untaxed", "amount_tax",
        F.col("amount_balance").alias("folio_balance"))
    p = partner.select("partner_id", F.col("name").alias("partner_name"), "street", "city",
                       "vat", "lang")
    j = with_company_amount(payment, company, move_line).join(p, "partner_id", "left").join(
        bal, "folio_id", "left")
    copies = F.explode(F.array(F.lit("guest"), F.lit("hotel"))).alias("copy")
    return j.select(
        "payment_id", copies, "state", "partner_type", "payment_type", "journal",
        "payment_date", "amount", "currency", "communication", "partner_name", "street",
        "city", "vat", "lang", "folio_name", "amount_untaxed", "amount_tax", "folio_balance",
        "company_amount")


STATE_CLASSES = {
    "draft": "default", "cancel": "default", "none": "danger", "proforma": "warning",
    "proforma2": "warning", "open": "warning", "paid": "success",
}


def state_class(state: Column) -> Column:
    """Display class of an invoice state; NULL for an unknown state."""
    expr = None
    for value, cls in STATE_CLASSES.items():
        expr = (F.when(state == value, F.lit(cls)) if expr is None
                else expr.when(state == value, F.lit(cls)))
    return expr


def invoice_driver(invoice: DataFrame, vehicle: DataFrame, ids: DataFrame) -> DataFrame:
    """New invoice snapshot: invoices in ``ids`` are billed to their vehicle's driver.

    No vehicle, an unknown vehicle or a vehicle without driver clears the
    customer. Invoices outside ``ids`` keep theirs.
    """
    chosen = ids.select(F.col("invoice_id").alias("_iid")).distinct().withColumn(
        "_go", F.lit(True))
    v = vehicle.select(F.col("vehicle_id").alias("_vid"), F.col("driver_id").alias("_driver"))
    j = invoice.join(chosen, invoice["invoice_id"] == chosen["_iid"], "left").join(
        v, F.col("vehicle_id") == F.col("_vid"), "left")
    go = F.coalesce("_go", F.lit(False))
    return j.select(*[F.when(go, F.col("_driver")).otherwise(F.col("partner_id")).alias(c)
                      if c == "partner_id" else F.col(c) for c in invoice.columns])


def invoice_cards(invoice: DataFrame, partner: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Every invoice with customer name, vehicle name and state class."""
    p = partner.select("partner_id", F.col("name").alias("customer_name"))
    v = vehicle.select("vehicle_id", F.col("name").alias("vehicle_name"))
    j = invoice.join(p, "partner_id", "left").join(v, "vehicle_id", "left")
    return j.select("invoice_id", "partner_id", "customer_name", "amount_total_signed",
                    "currency", "vehicle_name", "number", "date_invoice", "state",
                    state_class(F.col("state")).alias("state_class"))


def format_money(payment: DataFrame, folio: DataFrame) -> DataFrame:
    """Display text of payment amounts and folio totals with their currency label."""
    p = payment.select(F.lit("payment").alias("kind"), F.col("payment_id").alias("id"),
                       F.lit("amount").alias("field"), "currency",
                       F.col("amount").cast(MONEY_TYPE).alias("amount"))
    f = folio.select("folio_id", "currency", F.explode(F.array(
        F.struct(F.lit("amount_untaxed").alias("field"), F.col("amount_untaxed").alias("amount")),
        F.struct(F.lit("amount_tax").alias("field"), F.col("amount_tax").alias("amount")),
        F.struct(F.lit("amount_total").alias("field"),
                 (F.col("amount_untaxed") + F.col("amount_tax")).cast(MONEY_TYPE)
                 .alias("amount")),
    )).alias("x")).select(F.lit("folio").alias("kind"), F.col("folio_id").alias("id"),
                          F.col("x.field").alias("field"), "currency",
                          F.col("x.amount").alias("amount"))
    both = p.unionByName(f)
    return both.withColumn("display", display_amount(F.col("amount"), F.col("currency")))


# Each reference checked by the integrity report: (table, column, target table, key).
REFERENCES = (
    ("hotel", "company_id", "company", "company_id"),
    ("room", "hotel_id", "hotel", "hotel_id"),
    ("folio", "partner_id", "partner", "partner_id"),
    ("folio", "hotel_id", "hotel", "hotel_id"),
    ("folio_line", "folio_id", "folio", "folio_id"),
    ("booking", "room_id", "room", "room_id"),
    ("booking", "folio_id", "folio", "folio_id"),
    ("payment", "folio_id", "folio", "folio_id"),
    ("payment", "partner_id", "partner", "partner_id"),
    ("move_line", "payment_id", "payment", "payment_id"),
    ("invoice", "partner_id", "partner", "partner_id"),
    ("invoice", "vehicle_id", "vehicle", "vehicle_id"),
    ("invoice", "folio_id", "folio", "folio_id"),
    ("vehicle", "driver_id", "partner", "partner_id"),
    ("desk_event", "folio_id", "folio", "folio_id"),
    ("desk_event", "room_id", "room", "room_id"),
)


def references(tables) -> DataFrame:
    """Every set reference of every table: ``relation, target, ref, row_key``.

    ``row_key`` is the referring row's own first column. One slim table for all
    relations, so every reference is checked by a single join.
    """
    parts = []
    for table, col, target, _ in REFERENCES:
        src = getattr(tables, table)
        parts.append(src.where(F.col(col).isNotNull()).select(
            F.lit(f"{table}.{col}").alias("relation"), F.lit(target).alias("target"),
            F.col(col).cast("long").alias("ref"),
            F.col(src.columns[0]).cast("long").alias("row_key")))
    return _union(parts)


def target_keys(tables) -> DataFrame:
    """``target, ref`` for every key of every referenced table (keys are unique)."""
    seen, parts = set(), []
    for _, _, target, key in REFERENCES:
        if target not in seen:
            seen.add(target)
            parts.append(getattr(tables, target).select(
                F.lit(target).alias("target"), F.col(key).cast("long").alias("ref")))
    return _union(parts)


def flag_references(tables) -> DataFrame:
    """References with ``orphan`` set when the key matches no row of the target."""
    found = target_keys(tables).withColumn("_found", F.lit(True))
    return references(tables).join(found, ["target", "ref"], "left").select(
        "relation", "ref", "row_key", F.col("_found").isNull().alias("orphan"))


def integrity_report(flagged: DataFrame) -> DataFrame:
    """One row per reference: rows with the column set and those pointing nowhere."""
    spark = flagged.sparkSession
    names = literal_rows(spark, [(f"{t}.{c}",) for t, c, _, _ in REFERENCES],
                         T.StructType([T.StructField("relation", T.StringType())]))
    counts = flagged.groupBy("relation").agg(F.count(F.lit(1)).alias("set_rows"),
                                             F.count_if(F.col("orphan")).alias("orphans"))
    return F.broadcast(names).join(counts, "relation", "left").select(
        "relation", F.coalesce("set_rows", F.lit(0)).cast("long").alias("set_rows"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"))


def orphan_rows(tables, orphan_keys: DataFrame) -> DataFrame:
    """Full referring rows (as JSON) of the orphan references in ``orphan_keys``.

    ``orphan_keys``: ``relation, row_key`` of orphans, typically a small table.
    """
    parts = []
    for table, col, _, _ in REFERENCES:
        src = getattr(tables, table)
        relation = f"{table}.{col}"
        keys = orphan_keys.where(F.col("relation") == relation).select(
            F.col("row_key").alias("_rk")).distinct()
        rows = src.where(F.col(col).isNotNull()).join(
            keys, F.col(src.columns[0]).cast("long") == F.col("_rk"), "left_semi")
        parts.append(rows.select(F.lit(relation).alias("relation"),
                                 F.col(src.columns[0]).cast("long").alias("row_key"),
                                 F.to_json(F.struct(*src.columns)).alias("row")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
