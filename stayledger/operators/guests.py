"""Guest master data: one person recorded under several partner ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import email_key, id_key, name_key, text_key, vat_key


def guest_dedup(partner: DataFrame) -> DataFrame:
    """Map every partner to a person: partners with the same name, id number and
    email (compared without case, padding, accent encoding or id punctuation)
    are one person, keyed by their smallest partner_id.

    A partner missing any of the three stays a person of its own. Grouping is
    an aggregate with a map-side partial step, so a person recorded thousands
    of times is not one task.
    """
    p = partner.select("partner_id", name_key(F.col("name")).alias("k_name"),
                       vat_key(F.col("vat")).alias("k_vat"),
                       email_key(F.col("email")).alias("k_email"))
    complete = (F.col("k_name").isNotNull() & F.col("k_vat").isNotNull()
                & F.col("k_email").isNotNull())
    keyed = p.where(complete)
    groups = keyed.groupBy("k_name", "k_vat", "k_email").agg(
        F.min("partner_id").alias("person_id"), F.count(F.lit(1)).alias("records"))
    matched = keyed.join(groups, ["k_name", "k_vat", "k_email"]).select(
        "partner_id", "person_id", "records")
    alone = p.where(~complete).select(
        "partner_id", F.col("partner_id").alias("person_id"), F.lit(1).cast("long").alias("records"))
    return matched.unionByName(alone)


def absorbed_partners(partner: DataFrame) -> DataFrame:
    """``partner_id, survivor_id`` of every record that an earlier one of the same person absorbs.

    Records are one person when name, id number and email are set on both and
    equal without case, surrounding white space, accent encoding and, in the id
    number, punctuation. The smallest partner_id survives.
    """
    keys = ["k_name", "k_vat", "k_email"]
    keyed = partner.select("partner_id", text_key(F.col("name")).alias("k_name"),
                           id_key(F.col("vat")).alias("k_vat"),
                           text_key(F.col("email")).alias("k_email")).dropna()
    survivors = keyed.groupBy(*keys).agg(
        F.min("partner_id").alias("survivor_id"), F.max("partner_id").alias("last")
    ).where("survivor_id < last").drop("last")
    return keyed.join(survivors, keys).where("partner_id <> survivor_id").select(
        "partner_id", "survivor_id")


def _filled(df: DataFrame, name: str) -> Column:
    """Whether a field holds anything; blank text does not count."""
    text = df.schema[name].dataType.typeName() == "string"
    return F.trim(name) != "" if text else F.col(name).isNotNull()


def merge_partners(partner: DataFrame, absorbed: DataFrame) -> DataFrame:
    """The partner table without absorbed records.

    A survivor takes each field that it lacks from the absorbed record with the
    smallest partner_id that has it.
    """
    fields = [c for c in partner.columns if c != "partner_id"]
    given = partner.join(absorbed, "partner_id").groupBy("survivor_id").agg(*[
        F.min_by(c, F.when(_filled(partner, c), F.col("partner_id"))).alias(f"given_{c}")
        for c in fields]).withColumnRenamed("survivor_id", "partner_id")
    return (
        partner.join(absorbed, "partner_id", "left_anti").join(given, "partner_id", "left")
        .select("partner_id", *[
            F.coalesce(F.when(_filled(partner, c), F.col(c)), f"given_{c}", c).alias(c)
            for c in fields])
        .select(*partner.columns))


def repoint(table: DataFrame, column: str, absorbed: DataFrame) -> DataFrame:
    """``table`` with references in ``column`` to absorbed records naming the survivors."""
    moves = absorbed.select(F.col("partner_id").alias("_from"), F.col("survivor_id").alias("_to"))
    return table.join(moves, F.col(column) == F.col("_from"), "left").select(*[
        F.coalesce("_to", column).alias(c) if c == column else F.col(c) for c in table.columns])


def repoint_companions(folio: DataFrame, absorbed: DataFrame) -> DataFrame:
    """``folio`` with absorbed companions replaced by their survivors, each named once."""
    moves = (
        folio.select("folio_id", F.explode("companion_ids").alias("partner_id"))
        .join(absorbed, "partner_id").groupBy("folio_id")
        .agg(F.map_from_entries(F.collect_set(F.struct("partner_id", "survivor_id"))).alias("_moves")))
    renamed = F.array_distinct(F.transform(
        "companion_ids", lambda c: F.coalesce(F.try_element_at(F.col("_moves"), c), c)))
    return folio.join(moves, "folio_id", "left").select(*[
        F.when(F.col("_moves").isNull(), F.col(c)).otherwise(renamed).alias(c)
        if c == "companion_ids" else F.col(c) for c in folio.columns])


def partner_references(absorbed: DataFrame, folio: DataFrame, payment: DataFrame,
                       invoice: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Each absorbed record with its survivor and how many rows of each kind name it."""
    named = {
        "folios": folio.select("partner_id"),
        "companions": folio.select(F.explode(F.array_distinct("companion_ids")).alias("partner_id")),
        "payments": payment.select("partner_id"),
        "invoices": invoice.select("partner_id"),
        "vehicles": vehicle.select(F.col("driver_id").alias("partner_id")),
    }
    rows = reduce(DataFrame.unionByName, [
        df.withColumn("kind", F.lit(kind)) for kind, df in named.items()])
    counts = rows.groupBy("partner_id").agg(*[
        F.count_if(F.col("kind") == kind).alias(kind) for kind in named])
    return absorbed.join(counts, "partner_id", "left").select(
        "partner_id", "survivor_id", *[F.coalesce(k, F.lit(0)).alias(k) for k in named])
