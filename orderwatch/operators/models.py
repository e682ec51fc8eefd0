"""Predictive reports: SLA breach probability per order, and team delay-rate forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ["region", "team", "category", "status"]
CATEGORY_SLOTS = 1024
NUMERIC = ["processing_time_hrs", "units_processed", "revenue_clean", "cost"]


def split_holdout(ops: DataFrame, buckets: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (order_id mod 5 not 0) and held-out rows (mod 5 = 0); no NULL ids."""
    keyed = ops.where(F.col("order_id").isNotNull())
    held = F.pmod(F.col("order_id"), F.lit(buckets)) == 0
    return keyed.where(~held), keyed.where(held)


def breach_risk_model(ops: DataFrame, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Fit a logistic regression of ``sla_breach`` on order attributes; score held-out orders.

    Categories are hashed into ``CATEGORY_SLOTS`` slots, so free text among them never
    makes the model grow; numbers are imputed with the training median. The fit is a
    distributed L-BFGS over the training rows; the result is deterministic.
    """
    train, held = split_holdout(ops)
    prep = train.select(*CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC],
                        F.col("sla_breach").cast("double").alias("label"))
    hashed = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=CATEGORY_SLOTS)
    imp = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(inputCols=["categories"] + [f"{c}_f" for c in NUMERIC],
                          outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                            standardization=True)
    model = Pipeline(stages=[hashed, imp, vec, lr]).fit(prep)
    scored = model.transform(held.select("order_id", *CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC]))
    return scored.select("order_id", vector_to_array("probability")[1].alias("breach_probability"))


def delay_forecast(ops: DataFrame, holdout: int = 3) -> DataFrame:
    """Forecast each team's monthly delay rate for the held-out months.

    The latest month is dropped as incomplete and the last ``holdout`` months are
    held out. A team's forecast is its pooled delay rate over all months before
    them. Only teams with orders in every held-out month
    are reported. Everything runs over the small team-month aggregate.
    """
    tm = ops.groupBy("team", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("is_delayed"), F.lit(0)).alias("delayed")
    )
    months = tm.select("month").distinct()
    order = Window.orderBy(F.desc("month"))
    months = months.withColumn("_back", F.row_number().over(order) - 1)
    # _back 0 is the latest month (dropped); 1..holdout are held out; the rest is history.
    tm = tm.join(months, "month")
    held = tm.where((F.col("_back") >= 1) & (F.col("_back") <= holdout))
    hist = tm.where(F.col("_back") > holdout)
    fc = hist.groupBy("team").agg((F.sum("delayed") * 100.0 / F.sum("rows")).alias("forecast_pct"))
    complete = held.groupBy("team").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") == holdout)
    return (
        held.join(complete.select("team"), "team", "left_semi")
        .join(fc, "team", "left")
        .select("team", "month", "forecast_pct", (F.col("delayed") * 100.0 / F.col("rows")).alias("actual_pct"))
        .orderBy("team", "month")
    )
