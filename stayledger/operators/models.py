"""Cancellation risk: which reservations end cancelled, learned from closed folios.

Features are built per folio with joins and partial aggregates only (lines,
bookings, the guest's earlier stays), then a logistic regression from Spark ML
is fitted on closed folios (``done`` or ``cancel``) and scores all others.
Training and scoring run on the executors; only the fitted coefficients come
back to the driver.

Features hold only what is known before a stay begins. The guest's history
counts stays that were over before the day of check-in. ``invoice_status`` and
``hotel_policy`` are left out because they are set by the same checkout that
closes a folio, and booking statuses because they copy the folio's state.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.stay import elapsed_seconds
from stayledger.operators.stays import distinct_lines

CLOSED = ("done", "cancel")
NUMERIC = [
    "stay_hours", "lead_rooms", "room_lines", "service_lines", "log_line_total", "companions",
    "bookings", "guest_past_stays", "guest_past_cancel_rate",
    "notes_len", "checkin_month", "checkin_dow", "guest_known",
]
CATEGORICAL = ["hotel_key", "currency_key"]


def _day(ts: str) -> Column:
    return F.coalesce(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def guest_history(folio: DataFrame, partner: DataFrame) -> DataFrame:
    """What is known of each guest on each day on which a stay of theirs begins.

    Columns: partner_id, day, past_stays and past_cancels (closed stays that
    ended on earlier days), known (the guest has a partner record). Stays are
    summed by guest and day first, so a guest with very many stays still is a
    row per day. Stays without a date count for no later one.
    """
    guests = folio.where(F.col("partner_id").isNotNull())
    begun = guests.select("partner_id", _day("checkin_date").alias("day"),
                          F.lit(0).alias("stays"), F.lit(0).alias("cancels"))
    over = guests.where(F.col("state").isin(*CLOSED) & F.col("checkin_date").isNotNull()
                        & F.col("checkout_date").isNotNull()).select(
        "partner_id",
        F.date_add(F.to_date(F.greatest("checkin_date", "checkout_date")), 1).alias("day"),
        F.lit(1).alias("stays"), (F.col("state") == "cancel").cast("int").alias("cancels"))
    by_day = begun.unionByName(over).groupBy("partner_id", "day").agg(
        F.sum("stays").alias("stays"), F.sum("cancels").alias("cancels"))
    so_far = Window.partitionBy("partner_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = partner.select("partner_id").distinct().withColumn("known", F.lit(1.0))
    return by_day.select(
        "partner_id", "day", F.sum("stays").over(so_far).alias("past_stays"),
        F.sum("cancels").over(so_far).alias("past_cancels")).join(known, "partner_id", "left")


def folio_features(folio: DataFrame, folio_line: DataFrame, booking: DataFrame,
                   partner: DataFrame) -> DataFrame:
    """One row per folio: ``folio_id, state, label`` and the model's feature columns."""
    lines = distinct_lines(folio_line).groupBy("folio_id").agg(
        F.count_if(F.col("line_type") == "room").alias("room_lines"),
        F.count_if(F.col("line_type") == "service").alias("service_lines"),
        F.countDistinct(F.when(F.col("line_type") == "room", F.col("product_id"))).alias(
            "lead_rooms"),
        F.sum(F.col("qty") * F.col("price_unit")).cast("double").alias("line_total"))
    bk = booking.where(F.col("folio_id").isNotNull()).groupBy("folio_id").agg(
        F.count(F.lit(1)).alias("bookings"))
    f = (folio.withColumn("day", _day("checkin_date"))
         .join(lines, "folio_id", "left").join(bk, "folio_id", "left")
         .join(guest_history(folio, partner), ["partner_id", "day"], "left"))
    past = F.coalesce("past_stays", F.lit(0))
    hours = elapsed_seconds(F.col("checkin_date"), F.col("checkout_date")) / 3600.0
    return f.select(
        "folio_id", "state", "hotel_id", "partner_id",
        F.when(F.col("state") == "cancel", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(hours, F.lit(0.0)).cast("double").alias("stay_hours"),
        F.coalesce("lead_rooms", F.lit(0)).cast("double").alias("lead_rooms"),
        F.coalesce("room_lines", F.lit(0)).cast("double").alias("room_lines"),
        F.coalesce("service_lines", F.lit(0)).cast("double").alias("service_lines"),
        F.log1p(F.greatest(F.coalesce("line_total", F.lit(0.0)), F.lit(0.0))).alias(
            "log_line_total"),
        F.coalesce(F.size(F.array_distinct("companion_ids")), F.lit(0)).cast("double").alias(
            "companions"),
        F.coalesce("bookings", F.lit(0)).cast("double").alias("bookings"),
        past.cast("double").alias("guest_past_stays"),
        F.when(past > 0, F.col("past_cancels") / past).otherwise(F.lit(0.0)).cast("double").alias(
            "guest_past_cancel_rate"),
        F.coalesce(F.length("notes"), F.lit(0)).cast("double").alias("notes_len"),
        F.coalesce(F.month("checkin_date"), F.lit(0)).cast("double").alias("checkin_month"),
        F.coalesce(F.dayofweek("checkin_date"), F.lit(0)).cast("double").alias("checkin_dow"),
        F.coalesce("known", F.lit(0.0)).alias("guest_known"),
        F.coalesce(F.col("hotel_id").cast("string"), F.lit("none")).alias("hotel_key"),
        F.coalesce(F.col("currency"), F.lit("none")).alias("currency_key"),
    )


def encoder() -> Pipeline:
    """Category indexing, one-hot encoding and assembly into ``features``."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep")
           for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL],
                          outputCol="features")
    return Pipeline(stages=[*idx, ohe, vec])


def classifier(reg: float = 0.01) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, tol=1e-5,
                              regParam=reg, elasticNetParam=0.0, standardization=True)


def held_out(features: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split of closed folios by a hash of folio_id."""
    closed = features.where(F.col("state").isin(*CLOSED))
    bucket = F.pmod(F.xxhash64("folio_id"), F.lit(1000)) < int(test_share * 1000)
    return closed.where(~bucket), closed.where(bucket)


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Encoder and classifier fitted on ``train`` (feature rows with ``label``)."""
    return Pipeline(stages=[*encoder().getStages(), classifier(reg)]).fit(train)


def area_under_roc(model, test: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on ``test``."""
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                       metricName="areaUnderROC")
    return float(ev.evaluate(model.transform(test)))


def score_open(model, features: DataFrame) -> DataFrame:
    """Risk of cancellation of every folio that is not closed, with a band for the front desk."""
    scored = model.transform(features.where(~F.coalesce(F.col("state").isin(*CLOSED), F.lit(False))))
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "folio_id", "state", "hotel_id", "partner_id", risk.alias("risk"),
        F.when(risk >= 0.5, "high").when(risk >= 0.2, "medium").otherwise("low").alias(
            "risk_band"))
