"""Price model invariants on the sf0.01 tables: quality bounds, exact
metrics, one chosen model, consistent flags, and reload equality."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.operators import pricing
from motorlens.plans import pricing as pricing_plan


@pytest.fixture(scope="module")
def valuation(spark, data_root):
    v = pricing_plan.value_with_models(spark, f"{data_root}/sf0.01")
    yield v
    v.training.release()


def test_leaderboard(valuation):
    board = {(r.model, r.split): r for r in valuation.board.collect()}
    assert len(board) == 6
    chosen = {r.model for r in board.values() if r.chosen}
    assert len(chosen) == 1
    best = max((r for r in board.values() if r.split == "test"), key=lambda r: r.r2)
    assert chosen == {best.model}
    assert best.r2 >= 0.6
    for r in board.values():
        assert math.isclose(r.rmse, math.sqrt(r.mse), rel_tol=1e-12)


def test_test_rmse_beats_mean(spark, valuation):
    rows = valuation.training.prepared
    train_mean = rows.filter("split = 'train'").agg(F.avg("price")).first()[0]
    test = valuation.flagged.join(rows.select("url", "split"), "url").filter("split = 'test'")
    err = test.agg(
        F.sqrt(F.avg((F.col("predicted_price") - F.col("price")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("price")) ** 2)).alias("mean"),
    ).first()
    assert err.model < err.mean


def test_flags_follow_rule(valuation):
    bad = valuation.flagged.filter(
        ~F.coalesce(
            F.when(F.col("price_residual_pct") < -15, F.col("anomaly_flag") == "overpriced")
            .when(F.col("price_residual_pct") > 15, F.col("anomaly_flag") == "underpriced")
            .otherwise(F.col("anomaly_flag") == "fair"),
            F.lit(False),
        )
    )
    assert bad.count() == 0


def test_reloaded_model_predicts_the_same(spark, data_root, valuation):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pricing_plan.save_models(valuation.training, path, valuation.chosen)
    pricing_plan.save_models(valuation.training, path, valuation.chosen)
    scored = pricing_plan.score_with_saved(
        spark, path, None, valuation.training.rows, valuation.training.auctions
    ).select("url", F.col("predicted_price").alias("again"))
    joined = valuation.flagged.join(scored, "url")
    assert joined.count() == valuation.flagged.count()
    worst = joined.agg(F.max(F.abs(F.col("again") - F.col("predicted_price")) / F.abs(F.col("predicted_price")))).first()[0]
    assert worst <= 1e-9


def test_importances(spark, valuation):
    names = pricing.feature_names(valuation.training.features)
    rows = pricing.importance_rows(spark, valuation.training.fitted, names)
    per_model = {m: [r for r in rows.collect() if r.model == m] for m in pricing.MODEL_NAMES}
    for model, rs in per_model.items():
        assert sorted(r.feature for r in rs) == sorted(names)
        assert max(r.relative for r in rs) == 1.0
        if model != "linear":
            assert math.isclose(sum(r.importance for r in rs), 1.0, rel_tol=1e-9)


def test_catalog_rows(spark, data_root, valuation):
    from pyspark.sql import types as T

    from motorlens.plans import market as market_plan

    catalog = pricing_plan.catalog_rows(valuation)
    assert tuple(catalog.columns) == pricing_plan.CATALOG_COLUMNS
    assert isinstance(catalog.schema["arf"].dataType, T.IntegerType)
    assert isinstance(catalog.schema["reg_date"].dataType, T.StringType)
    assert catalog.count() == valuation.flagged.count()
    # Finance columns come from the listed (not imputed) values.
    valued = market_plan.run_value_listings(spark, f"{data_root}/sf0.01").select(
        "url", F.col("scrap_value").alias("sv"), F.col("monthly_installment").alias("mi")
    )
    mismatched = catalog.join(valued, "url").filter(
        ~F.col("scrap_value").eqNullSafe(F.col("sv")) | ~F.col("monthly_installment").eqNullSafe(F.col("mi"))
    )
    assert mismatched.count() == 0
    assert catalog.filter(F.col("mileage").isNull() | F.col("power").isNull()).count() == 0


def test_streamed_scores_equal_batch_scores(spark, data_root):
    from motorlens.operators import recommend
    from motorlens.plans import market as market_plan
    from motorlens.plans import streams

    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = streams.run_score_new_listings(spark, base, out_dir=out)
    again = streams.run_score_new_listings(spark, base, out_dir=out)
    assert streamed.count() == streamed.select("url").distinct().count()
    # The saved model scores the same model rows in one batch.
    rows = pricing.model_rows(recommend.market_rows(market_plan.listings(spark, base)))
    chosen = [p.name for p in os.scandir(f"{out}/models") if p.name not in ("features", "chosen")]
    assert len(chosen) == 3
    batch = None
    for name in chosen:
        scored = pricing_plan.score_with_saved(
            spark, f"{out}/models", name, rows, pricing_plan.typed_auctions(spark, base)
        ).select("url", F.col("predicted_price").alias(f"p_{name}"))
        batch = scored if batch is None else batch.join(scored, "url")
    joined = streamed.join(batch, "url")
    assert joined.count() == rows.count() == streamed.count()
    # The stream used one of the saved models for every row.
    matches = [
        joined.filter(F.abs(F.col("predicted_price") - F.col(f"p_{n}")) <= 1e-9 * F.abs(F.col(f"p_{n}"))).count()
        for n in chosen
    ]
    assert max(matches) == rows.count()
    assert sorted(again.collect()) == sorted(streamed.collect())


def test_backtest_prices_every_later_listing(spark, data_root):
    from motorlens.operators import recommend
    from motorlens.plans import market as market_plan

    base = f"{data_root}/sf0.001"
    rows = pricing.model_rows(recommend.market_rows(market_plan.listings(spark, base))).select("snapshot_date", "price").toPandas()
    early = rows.snapshot_date <= pricing_plan.BACKTEST_CUTOFF
    later = rows[~early].groupby("snapshot_date").size().to_dict()
    result = pricing_plan.run_backtest_price_models(spark, base).toPandas()
    for _, one in result.groupby("model"):
        assert dict(zip(one.snapshot_date, one.listings)) == later
        assert (one.rmse >= one.mae).all()
        squares = (one.rmse**2 * one.listings).sum() / one.listings.sum()
        # Better than the mean price of the training rows.
        assert squares < ((rows[~early].price - rows[early].price.mean()) ** 2).mean()
    assert set(result.model) == {"linear", "forest", "boosted"}
    nothing_later = pricing_plan.run_backtest_price_models(spark, base, cutoff=rows.snapshot_date.max())
    assert nothing_later.count() == 0 and nothing_later.columns == list(result.columns)
