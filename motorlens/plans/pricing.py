"""Valuation jobs: train, compare and persist price models, flag deals and
publish the scored catalog.

Training features are materialised once (checkpointed and cached) for all
fits and released afterwards. The small results of training (six metric
rows, three fitted models, one chosen name) are the only things the driver
holds.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.operators import finance, pricing, recommend
from motorlens.operators.pricing import FeatureModel
from motorlens.plans import market as market_plan
from motorlens.plans.quality import auctions as typed_auctions
from motorlens.session import cut_lineage, job_dir
from motorlens.sources.sinks import write_json, write_parquet
from motorlens.sources.tables import read_table

log = logging.getLogger("motorlens")

CATALOG_COLUMNS = (
    "url",
    "carmodel",
    "transmission",
    "fuel_type",
    "type_of_vehicle",
    "dealer",
    "reg_date",
    "anomaly_flag",
    "price",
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
    "parf_rebate",
    "coe_rebate",
    "scrap_value",
    "loan_amount",
    "monthly_installment",
    "downpayment",
    "monthly_depreciation",
    "mileage_per_year",
    "power_to_weight",
    "coe_premium_at_reg",
    "predicted_price",
    "price_residual",
    "price_residual_pct",
)


# Text columns come first, measures after them.
CATALOG_SCHEMA = ", ".join(
    f"{name} {'string' if place < 8 else 'int' if name == 'arf' else 'double'}" for place, name in enumerate(CATALOG_COLUMNS)
)


def split_rows(spark: SparkSession, base_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Model rows of the market (with finance columns) and their split. With
    ``fields``, only these collected fields are moved; the others are null."""
    rows = pricing.model_rows(recommend.market_rows(market_plan.listings(spark, base_dir, fields=fields)))
    return pricing.train_test_split(rows)


@dataclass
class Training:
    """Everything one training run produces."""

    rows: DataFrame
    auctions: DataFrame
    features: FeatureModel
    prepared: DataFrame
    fitted: dict[str, object] = field(default_factory=dict)

    def predictions(self, names: tuple[str, ...] | None = None) -> DataFrame:
        """Predictions of the fitted models on every model row."""
        parts = []
        for name in names or tuple(self.fitted):
            scored = self.fitted[name].transform(self.prepared)
            parts.append(scored.select(F.lit(name).alias("model"), "url", "split", "price", "predicted_price"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def release(self) -> None:
        self.prepared.unpersist()


# Rows a task holds of the training table, unless that leaves cores idle.
ROWS_PER_TASK = 500_000


def hold_for_training(prepared: DataFrame) -> DataFrame:
    """Store the prepared rows in few, large parts and keep them in memory.

    Every part adds its own statistics of all open tree nodes to each pass over
    the rows, so many small parts would shuffle far more than the rows hold.
    """
    stored = cut_lineage(prepared)
    return hold_in_parts(stored, stored.sparkSession.sparkContext.defaultParallelism)


def hold_in_parts(rows: DataFrame, least: int) -> DataFrame:
    """Keep rows in memory in ``least`` parts, or more if a part would get too large."""
    return rows.coalesce(max(1, least, -(-rows.count() // ROWS_PER_TASK))).persist()


def prepare_training(spark: SparkSession, base_dir: str) -> Training:
    """Fit the feature transformation on training rows and materialise all model rows."""
    rows = split_rows(spark, base_dir)
    auctions = typed_auctions(spark, base_dir)
    # Several fits read these, so listings are cleaned once for all of them.
    inputs = split_rows(spark, base_dir, pricing.COLLECTED_INPUTS)
    inputs = cut_lineage(inputs.select("url", "split", "price", *pricing.FEATURE_INPUTS))
    features = pricing.fit_features(inputs.filter(F.col("split") == "train"), auctions)
    prepared = features.prepare(inputs, auctions).select("url", "split", "price", "features")
    return Training(rows, auctions, features, hold_for_training(prepared))


def fit(training: Training, names: tuple[str, ...] = pricing.MODEL_NAMES) -> Training:
    """Fit the named models on the training rows, concurrently: each fit is a
    sequence of small Spark jobs, so running them side by side keeps the
    cluster busy (as MLlib's cross-validator does with ``parallelism``)."""
    train = training.prepared.filter(F.col("split") == "train")
    models = pricing.estimators()
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(models[name].fit, train) for name in names}
        for name, future in futures.items():
            training.fitted[name] = future.result()
    return training


def _single_model(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    training = fit(prepare_training(spark, base_dir), (name,))
    out = cut_lineage(training.predictions((name,)).select("url", "split", "predicted_price"))
    training.release()
    return out


def run_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of every model row, by URL hash."""
    return split_rows(spark, base_dir).select("url", "split")


def run_index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency index of each categorical value, as the model encoders assign it."""
    return pricing.category_index(market_plan.market(spark, base_dir, materialize=False))


def run_build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scaled feature vector of every model row, as an array column."""
    training = prepare_training(spark, base_dir)
    names = pricing.feature_names(training.features)
    out = pricing.features_as_array(training.prepared).select(
        "url", "split", "price", F.col("feature_values"), F.lit(",".join(names)).alias("feature_names")
    )
    return out


def run_fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net regression of price fitted on training rows; predictions for all model rows."""
    return _single_model(spark, base_dir, "linear")


def run_fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest regression of price fitted on training rows; predictions for all model rows."""
    return _single_model(spark, base_dir, "forest")


def run_fit_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on training rows; predictions for all model rows."""
    return _single_model(spark, base_dir, "boosted")


def cross_validation(spark: SparkSession, training: Training, k: int = 5, parallelism: int = 8) -> DataFrame:
    """Per-fold RMSE of each model over the training rows only; the folds are
    disjoint and cover every training row. Fold fits run concurrently, so each
    gets few parts: together they keep all cores busy, and every part less saves
    its statistics of all tree nodes in each pass."""
    train = training.prepared.filter(F.col("split") == "train").withColumn("fold", pricing.fold_column(k))
    train = hold_in_parts(train, 2 * train.sparkSession.sparkContext.defaultParallelism // parallelism)

    def one(name: str, est, fold: int) -> tuple[str, int, float | None]:
        model = est.fit(train.filter(F.col("fold") != fold))
        held = model.transform(train.filter(F.col("fold") == fold))
        err = F.col("predicted_price") - F.col("price")
        mse = held.agg(F.avg(err * err).alias("mse")).first()["mse"]
        return name, fold, math.sqrt(mse) if mse is not None else None

    # Boosted trees take longest by far, so they start first.
    tasks = [(name, est, fold) for name, est in reversed(pricing.estimators().items()) for fold in range(1, k + 1)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(lambda t: one(*t), tasks))
    train.unpersist()
    df = spark.createDataFrame(results, "model string, fold int, rmse double")
    means = df.groupBy(F.col("model").alias("_m")).agg(F.avg("rmse").alias("mean_rmse"))
    return df.join(means, df["model"] == means["_m"]).drop("_m")


def run_cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE of each price model on the training rows."""
    training = prepare_training(spark, base_dir)
    out = cross_validation(spark, training)
    training.release()
    return out


def leaderboard(training: Training, cv: DataFrame | None = None) -> DataFrame:
    """Train and test metrics of each fitted model, its CV error, and the chosen model."""
    metrics = pricing.regression_metrics(training.predictions(), ["model", "split"])
    if cv is not None:
        cv_mean = cv.select(F.col("model").alias("_cm"), "mean_rmse").distinct()
        metrics = metrics.join(cv_mean, metrics["model"] == cv_mean["_cm"], "left").drop("_cm")
        metrics = metrics.withColumnRenamed("mean_rmse", "cv_rmse")
    else:
        metrics = metrics.withColumn("cv_rmse", F.lit(None).cast("double"))
    return pricing.choose_model(metrics).select("model", "split", "rmse", "mae", "mse", "r2", "cv_rmse", "chosen")


def run_train_price_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three models, score both splits, cross-validate, choose the
    best by test R² and write the comparison report as JSON."""
    out_dir = out_dir or job_dir(spark, "train_price_models")
    training = prepare_training(spark, base_dir)
    # The final fits take turns with those of the folds, so neither leaves cores idle.
    with ThreadPoolExecutor(max_workers=1) as pool:
        final = pool.submit(fit, training)
        cv = cut_lineage(cross_validation(spark, training))
        final.result()
    board = cut_lineage(leaderboard(training, cv))
    training.release()
    write_json(board, f"{out_dir}/model_comparison")
    return board


def chosen_name(board: DataFrame) -> str:
    """The chosen model's name: a single row of the six-row leaderboard."""
    return board.filter("chosen").select("model").first()["model"]


@dataclass
class Valuation:
    training: Training
    board: DataFrame
    chosen: str
    flagged: DataFrame


def value_with_models(spark: SparkSession, base_dir: str) -> Valuation:
    """Train all three models, choose one and flag every model row with it."""
    training = fit(prepare_training(spark, base_dir))
    board = cut_lineage(leaderboard(training))
    best = chosen_name(board)
    scored = training.fitted[best].transform(training.prepared).select("url", "price", "predicted_price")
    flagged = cut_lineage(pricing.flag_deals(scored))
    return Valuation(training, board, best, flagged)


FLAG_COLUMNS = ("url", "price", "predicted_price", "price_residual", "price_residual_pct", "anomaly_flag")


def run_flag_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model row scored by the chosen model and flagged over-, fairly or underpriced."""
    v = value_with_models(spark, base_dir)
    v.training.release()
    return v.flagged.select(*FLAG_COLUMNS)


def top_deals(flagged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` listings whose model price most exceeds the asking price."""
    order = [F.col("price_residual_pct").desc(), F.col("url").asc()]
    top = flagged.filter(F.col("price_residual_pct").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "url",
        "price",
        "predicted_price",
        "price_residual_pct",
        "anomaly_flag",
    )


def run_top_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten listings whose model price most exceeds the asking price."""
    v = value_with_models(spark, base_dir)
    v.training.release()
    return top_deals(v.flagged)


def deal_breakdown(flagged: DataFrame) -> DataFrame:
    """Rows per deal flag, the null flag included."""
    return flagged.groupBy("anomaly_flag").agg(F.count(F.lit(1)).alias("listings"))


def run_deal_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of scored listings per deal flag."""
    v = value_with_models(spark, base_dir)
    v.training.release()
    return deal_breakdown(v.flagged)


def run_feature_importance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank each model's features and write the top 15 per model as JSON."""
    out_dir = out_dir or job_dir(spark, "feature_importance")
    training = fit(prepare_training(spark, base_dir))
    rows = pricing.importance_rows(spark, training.fitted, pricing.feature_names(training.features))
    training.release()
    write_json(rows.filter(F.col("rank") <= 15), f"{out_dir}/top_features")
    return rows


def save_models(training: Training, path: str, chosen: str) -> None:
    """Overwrite the saved feature transformation, the three models and the
    name of the chosen one, so that a later run can score from the folder."""
    training.features.save(f"{path}/features")
    for name, model in training.fitted.items():
        model.write().overwrite().save(f"{path}/{name}")
    # Written last: its presence says that the folder is complete.
    names = training.rows.sparkSession.createDataFrame([(chosen,)], "name string")
    names.write.mode("overwrite").parquet(f"{path}/chosen")


def load_scorer(spark: SparkSession, path: str, name: str | None = None) -> tuple[FeatureModel, object]:
    """A saved feature transformation and one saved model, by default the
    chosen one."""
    name = name or spark.read.schema("name string").parquet(f"{path}/chosen").first().name
    return FeatureModel.load(spark, f"{path}/features"), pricing.MODEL_CLASSES[name].load(f"{path}/{name}")


def score_with_saved(
    spark: SparkSession, path: str, name: str | None, rows: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Score rows with the saved feature transformation and the named model,
    or the chosen one if ``name`` is None."""
    features, model = load_scorer(spark, path, name)
    return model.transform(features.prepare(rows, auctions))


def catalog_rows(v: Valuation) -> DataFrame:
    """Catalog columns of every scored model row: finance from the listed
    values, measures and ratios after training-median imputation."""
    rows = v.training.rows
    filled = v.training.features.imputer.transform(rows.drop(*finance.FINANCE_COLUMNS))
    enriched = pricing.ratio_features(pricing.premium_at_registration(filled, v.training.auctions))
    # The registration fee is shown as listed; only the six measures are filled.
    money = rows.select(F.col("url").alias("_u"), F.col("arf").alias("_arf"), *finance.FINANCE_COLUMNS)
    flags = v.flagged.select(
        F.col("url").alias("_f"), "predicted_price", "price_residual", "price_residual_pct", "anomaly_flag"
    )
    out = enriched.join(money, enriched["url"] == money["_u"]).join(flags, enriched["url"] == flags["_f"])
    out = out.withColumns({"reg_date": F.date_format("reg_date", "yyyy-MM-dd"), "arf": F.col("_arf")})
    return out.select(*CATALOG_COLUMNS)


def scored_catalog_rows(rows: DataFrame, features: FeatureModel, model, auctions: DataFrame) -> DataFrame:
    """Catalog rows of model rows, scored by a fitted or saved model: finance
    and registration fee as listed, measures and ratios after imputation."""
    listed = rows.withColumn("listed", F.struct("arf", *finance.FINANCE_COLUMNS)).drop(*finance.FINANCE_COLUMNS)
    scored = pricing.flag_deals(model.transform(features.prepare(listed, auctions)))
    as_listed = {name: F.col(f"listed.{name}") for name in ("arf", *finance.FINANCE_COLUMNS)}
    scored = scored.withColumns({**as_listed, "reg_date": F.date_format("reg_date", "yyyy-MM-dd")})
    types = dict(column.split(" ") for column in CATALOG_SCHEMA.split(", "))
    return scored.select(*[F.col(name).cast(types[name]).alias(name) for name in CATALOG_COLUMNS])


def run_score_and_publish_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value, train, choose, score and publish: saves the models and feature
    transformation, writes the catalog as Parquet and the reports as JSON, and
    logs counts per deal flag."""
    out_dir = out_dir or job_dir(spark, "catalog")
    v = value_with_models(spark, base_dir)
    save_models(v.training, f"{out_dir}/models", v.chosen)
    write_json(v.board, f"{out_dir}/model_comparison")
    names = pricing.feature_names(v.training.features)
    importance = pricing.importance_rows(spark, v.training.fitted, names)
    write_json(importance.filter(F.col("rank") <= 15), f"{out_dir}/feature_importance")
    write_parquet(catalog_rows(v), f"{out_dir}/catalog")
    v.training.release()
    catalog = spark.read.parquet(f"{out_dir}/catalog")
    for row in deal_breakdown(catalog).collect():
        log.info("catalog: %s listings flagged %s", row["listings"], row["anomaly_flag"])
    return catalog.select(*CATALOG_COLUMNS)


def run_lookup_listings(spark: SparkSession, base_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """The catalog rows of all listings whose pages were saved, price estimate
    and deal flag included; URLs that the catalog lacks give no row.

    ``catalog_dir`` is the folder of a published catalog; without it, one is
    published first.
    """
    if catalog_dir:
        catalog = spark.read.schema(CATALOG_SCHEMA).parquet(f"{catalog_dir}/catalog")
    else:
        catalog = run_score_and_publish_catalog(spark, base_dir)
    wanted = read_table(spark, base_dir, "listing_pages").select("url")
    return recommend.lookup_listings(catalog, wanted)


# Listings seen up to this date train the models that price later ones.
BACKTEST_CUTOFF = dt.date(2025, 10, 31)
BACKTEST_SCHEMA = "model string, snapshot_date date, listings long, rmse double, mae double, mean_residual_pct double"


def run_backtest_price_models(spark: SparkSession, base_dir: str, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """How well models trained on earlier snapshots price later listings, per
    snapshot: a rising error says when to train again.

    Medians, encodings and scaling are fitted before the cut-off as well, so
    nothing of the later listings reaches the models.
    """
    rows = pricing.model_rows(market_plan.market(spark, base_dir, materialize=False))
    is_early = F.col("snapshot_date") <= F.lit(cutoff)
    rows = cut_lineage(rows.withColumn("split", F.when(is_early, "train").otherwise("later")))
    if len(rows.select("split").distinct().collect()) < 2:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    auctions = typed_auctions(spark, base_dir)
    features = pricing.fit_features(rows.filter("split = 'train'"), auctions)
    prepared = hold_for_training(
        features.prepare(rows, auctions).select("url", "split", "snapshot_date", "price", "features")
    )
    training = fit(Training(rows, auctions, features, prepared))
    later = prepared.filter("split = 'later'")
    scored = [model.transform(later).withColumn("model", F.lit(name)) for name, model in training.fitted.items()]
    flagged = pricing.flag_deals(reduce(DataFrame.unionByName, scored))
    error = F.col("predicted_price") - F.col("price")
    result = flagged.groupBy("model", "snapshot_date").agg(
        F.count("*").alias("listings"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg("price_residual_pct").alias("mean_residual_pct"),
    )
    result = cut_lineage(result)
    training.release()
    return result



def run_persist_and_score(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted transformation and chosen model, reload them from
    storage and score the model rows with the reloaded objects."""
    out_dir = out_dir or job_dir(spark, "price_models")
    v = value_with_models(spark, base_dir)
    save_models(v.training, out_dir, v.chosen)
    v.training.release()
    rows = split_rows(spark, base_dir)
    scored = score_with_saved(spark, out_dir, None, rows, typed_auctions(spark, base_dir))
    return scored.select("url", "predicted_price")


def run_recommend_with_deal_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations with each candidate's model price and deal flag."""
    v = value_with_models(spark, base_dir)
    v.training.release()
    m = market_plan.narrow_market(spark, base_dir)
    ranked = recommend.recommend_replacements(m, market_plan.requests(spark, base_dir))
    flags = v.flagged.select(F.col("url").alias("_u"), "predicted_price", "anomaly_flag")
    out = ranked.join(flags, ranked["url"] == flags["_u"], "left")
    return out.select(
        "request_id", "rank", "url", "price", "similarity_score", "net_upgrade_cost", "predicted_price", "anomaly_flag"
    )
