"""Models over the panel: risk-profile clusters of countries, and a next-month escalation classifier.

Both use Spark ML estimators, which fit with distributed passes over the data; the
only driver-side step is choosing the feature columns, which is a bounded list of
indicator labels (as a pivot would find them).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import month_index
from . import features
from . import presets as p


def risk_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """One row per country code: mean risk index values and mean indicator scores over the years."""
    trend = p.cleaned(spark, data_dir, p.RISK_TREND).filter(F.col("month") == 1)
    wri = [c for c in trend.columns if c.startswith("wri_") and c != "wri_imputed_share"]
    trend_means = trend.groupBy("iso3").agg(*[F.avg(c).alias(c) for c in wri])
    scores = (p.cleaned(spark, data_dir, p.RISK_INDICATORS).filter(F.col("month") == 1)
              .select("iso3", F.explode("inform_scores").alias("label", "score")))
    labels = sorted(r[0] for r in scores.select("label").distinct().collect())
    score_means = scores.groupBy("iso3").agg(*[F.avg(F.when(F.col("label") == x, F.col("score"))).alias(x)
                                               for x in labels])
    profiles = trend_means.join(score_means, "iso3", "full")
    return profiles, wri + labels


def country_risk_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Countries grouped into ``k`` clusters of similar risk profiles (standardized k-means).

    Missing profile values are filled with the feature's mean over all countries.
    """
    profiles, cols = risk_profiles(spark, data_dir)
    means = profiles.agg(*[F.avg(c).alias(c) for c in cols]).first()
    filled = profiles.fillna({c: float(means[c]) if means[c] is not None else 0.0 for c in cols})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(filled)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(filled)
    center_of = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    diff = F.transform(F.arrays_zip(vector_to_array("features").alias("x"), F.element_at(center_of, F.col("cluster") + 1).alias("c")),
                       lambda e: (e["x"] - e["c"]) * (e["x"] - e["c"]))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    return out.select("iso3", F.col("cluster").cast("int"), distance.alias("distance_to_center"),
                      F.lit(len(cols)).alias("n_features"))


SIGNALS = ["fatalities_lag_1", "fatalities_lag_3", "fatalities_lag_12", "fatalities_sum_3", "fatalities_mean_3",
           "fatalities_sum_12", "fatalities_mean_12", "month_sin", "month_cos",
           "views_conflict_forecasts_views_main_mean", "gdacs_event_count", "political_violence_events",
           "political_violence_fatalities"]


def escalation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-feature rows of political violence country-months labelled with next-month escalation.

    Escalation: the same country's fatalities in the next calendar month exceed this
    month's; rows without a next month are left unlabelled (null).
    """
    rows = (features.model_feature_set(spark, data_dir)
            .filter(F.col("political_violence_fatalities").isNotNull())
            .withColumn("_idx", month_index("year", "month")))
    series = rows.groupBy("iso3", "country", "_idx").agg(F.first("political_violence_fatalities").alias("_f"))
    nxt = series.withColumn("_next", F.first("_f").over(
        Window.partitionBy("iso3", "country").orderBy("_idx").rangeBetween(1, 1))).drop("_f")
    labelled = rows.join(nxt, ["iso3", "country", "_idx"], "left")
    label = F.when(F.col("_next").isNotNull(),
                   (F.col("_next") > F.col("political_violence_fatalities")).cast("double"))
    return labelled.withColumn("label", label)


def escalation_classifier(spark: SparkSession, data_dir: str, holdout_from_year: int = 2024) -> DataFrame:
    """Logistic-regression escalation model trained before ``holdout_from_year`` and scored on all rows.

    Returns per country-month: the label, the predicted probability and prediction, and
    whether the row was in the training or the held-out split.
    """
    rows = escalation_rows(spark, data_dir).fillna(0.0, subset=SIGNALS)
    rows = rows.withColumn("split", F.when(F.col("year") < holdout_from_year, "train").otherwise("holdout"))
    train = rows.filter((F.col("split") == "train") & F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SIGNALS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows)
    return scored.select("iso3", "country", "year", "month", "label",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction"), "split")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the labelled held-out rows."""
    held = scored.filter((F.col("split") == "holdout") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label")
    return evaluator.evaluate(held)
