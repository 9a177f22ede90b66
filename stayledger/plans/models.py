"""Model jobs: the cancellation-risk model trained and applied to open folios."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import models as ops
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables


def cancellation_risk_model(spark: SparkSession, data_dir: str,
                            run_dir: str | None = None) -> DataFrame:
    """Measure held-out AUC, train on every closed folio, score every open folio.

    Writes the fitted model, a ``metrics`` table (rows per split, with the
    held-out AUC) and the ``scores`` table; returns the scores.
    """
    t = Tables(spark, data_dir)
    run = run_dir or new_run_dir(spark, "cancellation_risk_model")
    feats = ops.folio_features(t.folio, t.folio_line, t.booking, t.partner)
    write_snapshot(feats, run, "features")
    features = read_snapshot(spark, run, "features")
    # The encoders learn only category lists (hotels, currencies), never labels,
    # so they are fitted once on every closed folio and shared by both fits.
    enc = ops.encoder().fit(features.where(F.col("state").isin(*ops.CLOSED)))
    encoded = enc.transform(features)
    train, test = ops.held_out(encoded)
    auc = ops.area_under_roc(ops.classifier().fit(train), test)
    # The published model learns from every closed folio; the split above
    # only measures how well the method generalizes.
    model = PipelineModel(stages=[*enc.stages, ops.classifier().fit(
        encoded.where(F.col("state").isin(*ops.CLOSED)))])
    model.write().save(f"{run}/model")
    sizes = train.select(F.lit("train").alias("split")).unionByName(
        test.select(F.lit("test").alias("split"))).groupBy("split").count()
    write_snapshot(sizes.withColumn("held_out_auc", F.lit(auc)), run, "metrics")
    write_snapshot(ops.score_open(model.stages[-1], encoded), run, "scores")
    return read_snapshot(spark, run, "scores")
