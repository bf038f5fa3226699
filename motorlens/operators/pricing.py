"""Price models: features, split, fits, evaluation and deal flags.

Everything learned is fitted on training rows only: the median imputer (a
small table), the category indexers, one-hot encoders, assembler and scaler
(an MLlib ``PipelineModel``). Scoring applies the fitted state to any rows,
so the same objects serve batch scoring, reloading and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.operators.enrich import MedianImputer, fit_median_imputer, premium_at_registration, ratio_features
from motorlens.policy import DEALS, DealPolicy

CATEGORICAL = ("transmission", "fuel_type", "type_of_vehicle")
NUMERIC_FEATURES = (
    "engine_cap",
    "power",
    "curb_weight",
    "mileage",
    "coe",
    "omv",
    "arf",
    "road_tax",
    "owners",
    "car_age_years",
    "coe_months_left",
    "mileage_per_year",
    "power_to_weight",
    "coe_premium_at_reg",
)
# Measures filled from training medians before features are assembled. The
# registration fee is filled too so every model row can be scored.
MODEL_IMPUTED = ("mileage", "power", "road_tax", "engine_cap", "curb_weight", "coe", "arf")
# Listing columns that the features are made from.
FEATURE_INPUTS = (
    *CATEGORICAL,
    "reg_date",
    *[name for name in NUMERIC_FEATURES if name not in ("mileage_per_year", "power_to_weight", "coe_premium_at_reg")],
)
# Collected fields that those columns and the label are made from.
COLLECTED_INPUTS = ("price", *[name for name in FEATURE_INPUTS if name not in ("car_age_years", "coe_months_left")])
MODEL_NAMES = ("linear", "forest", "boosted")
LABEL = "price"
SEED = 42


def model_rows(market: DataFrame) -> DataFrame:
    """Market rows a price model can use: OMV and owner count known."""
    return market.filter(F.col("omv").isNotNull() & F.col("owners").isNotNull())


def split_column(seed: int = SEED, train_share: float = 0.8, key: str = "url") -> Column:
    """`train` or `test` from a hash of the seed and the key alone, so reruns,
    repartitioning and new rows never move a row between splits."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000))
    return F.when(bucket < int(train_share * 10000), F.lit("train")).otherwise(F.lit("test"))


def fold_column(k: int = 5, seed: int = SEED, key: str = "url") -> Column:
    """Fold 1..k from a second, independent hash of the key."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), F.col(key)), F.lit(k)) + 1).cast("int")


def train_test_split(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return rows.withColumn("split", split_column(seed))


@dataclass
class FeatureModel:
    """Fitted feature transformation: medians, premiums and the MLlib encoders."""

    imputer: MedianImputer
    encoders: PipelineModel

    def prepare(self, df: DataFrame, auctions: DataFrame) -> DataFrame:
        """Impute, add premiums and ratios (over imputed values), assemble and scale."""
        filled = self.imputer.transform(df)
        with_premium = premium_at_registration(filled, auctions)
        return self.encoders.transform(ratio_features(with_premium))

    def save(self, path: str) -> None:
        self.imputer.save(f"{path}/medians")
        self.encoders.write().overwrite().save(f"{path}/encoders")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        return cls(MedianImputer.load(spark, f"{path}/medians", MODEL_IMPUTED), PipelineModel.load(f"{path}/encoders"))


def encoder_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL),
        outputCols=[f"{c}_idx" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CATEGORICAL],
        outputCol="raw_features",
        handleInvalid="keep",
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    return Pipeline(stages=[indexer, onehot, assembler, scaler])


def fit_features(train: DataFrame, auctions: DataFrame) -> FeatureModel:
    """Fit medians on training rows, then the encoders on the training rows
    as the medians leave them."""
    imputer = fit_median_imputer(train, MODEL_IMPUTED)
    filled = ratio_features(premium_at_registration(imputer.transform(train), auctions))
    return FeatureModel(imputer, encoder_pipeline().fit(filled))


def feature_names(features: FeatureModel) -> list[str]:
    """Slot names: the numeric features in order, then `column=value` for each
    one-hot slot (the extra null/unseen slot is dropped by the encoder)."""
    indexer = features.encoders.stages[0]
    names = list(NUMERIC_FEATURES)
    for column, labels in zip(CATEGORICAL, indexer.labelsArray):
        names += [f"{column}={v}" for v in labels]
    return names


def estimators(
    forest_trees: int = 100, forest_depth: int = 10, boost_rounds: int = 100, boost_depth: int = 8
) -> dict[str, object]:
    """The three regressors with their settings."""
    common = {"featuresCol": "features", "labelCol": LABEL, "predictionCol": "predicted_price"}
    return {
        "linear": LinearRegression(maxIter=100, regParam=0.1, elasticNetParam=0.5, **common),
        "forest": RandomForestRegressor(numTrees=forest_trees, maxDepth=forest_depth, seed=SEED, **common),
        "boosted": GBTRegressor(
            maxIter=boost_rounds, maxDepth=boost_depth, stepSize=0.1, seed=SEED, lossType="squared", **common
        ),
    }


MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "forest": RandomForestRegressionModel,
    "boosted": GBTRegressionModel,
}


def regression_metrics(predictions: DataFrame, groups: list[str]) -> DataFrame:
    """RMSE, MAE, MSE and R² (1 − SSE/SST about each group's own mean label)."""
    err = F.col("predicted_price") - F.col(LABEL)
    agg = predictions.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("_sst"),
    )
    mse = F.col("_sse") / F.col("_n")
    return agg.select(
        *groups,
        F.sqrt(mse).alias("rmse"),
        "mae",
        mse.alias("mse"),
        (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def choose_model(metrics: DataFrame) -> DataFrame:
    """Mark the model with the highest test R²; ties go to the earlier of
    linear, forest, boosted. At most three models: one small window."""
    order = F.create_map(*[x for i, m in enumerate(MODEL_NAMES) for x in (F.lit(m), F.lit(i))])
    test = metrics.filter(F.col("split") == "test").select(
        "model", F.row_number().over(Window.orderBy(F.col("r2").desc_nulls_last(), order[F.col("model")])).alias("_r")
    )
    best = test.filter(F.col("_r") == 1).select(F.col("model").alias("_best"))
    return metrics.join(F.broadcast(best), metrics["model"] == best["_best"], "left").withColumn(
        "chosen", F.col("_best").isNotNull()
    ).drop("_best")


def flag_deals(scored: DataFrame, policy: DealPolicy = DEALS) -> DataFrame:
    """Residuals against the listed price and the deal flag; exactly ±15 %
    is fair and a null prediction gives a null flag."""
    residual = F.col("predicted_price") - F.col(LABEL)
    pct = F.lit(100.0) * residual / F.col(LABEL)
    t = policy.threshold_pct
    flag = (
        F.when(F.col("predicted_price").isNull() | pct.isNull(), F.lit(None).cast("string"))
        .when(pct < -t, F.lit("overpriced"))
        .when(pct > t, F.lit("underpriced"))
        .otherwise(F.lit("fair"))
    )
    return scored.withColumns({"price_residual": residual, "price_residual_pct": pct, "anomaly_flag": flag})


def importance_rows(spark: SparkSession, fitted: dict[str, object], names: list[str]) -> DataFrame:
    """One row per (model, slot): tree importances or absolute coefficients,
    ranked descending (ties by slot order) and relative to the largest."""
    rows = []
    for model, m in fitted.items():
        values = m.coefficients.toArray() if model == "linear" else m.featureImportances.toArray()
        for slot, (name, v) in enumerate(zip(names, values)):
            rows.append((model, slot, name, float(abs(v))))
    df = spark.createDataFrame(rows, "model string, slot int, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("slot").asc())
    top = Window.partitionBy("model")
    return df.select(
        "model",
        "feature",
        "importance",
        F.row_number().over(w).alias("rank"),
        F.when(F.max("importance").over(top) > 0, F.col("importance") / F.max("importance").over(top)).alias(
            "relative"
        ),
    )


def category_index(market: DataFrame, columns: tuple[str, ...] = CATEGORICAL) -> DataFrame:
    """Frequency index of each categorical value as the encoders assign it:
    most frequent first, ties by value; null and unseen share index n_levels."""
    pairs = market.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias(
            "u"
        )
    ).select("u.*")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        "frequency",
        (F.row_number().over(w) - 1).cast("int").alias("category_index"),
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("n_levels"),
    )


def features_as_array(df: DataFrame) -> DataFrame:
    """The scaled feature vector as an array column, for inspection."""
    return df.withColumn("feature_values", vector_to_array("features"))
