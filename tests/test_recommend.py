"""Recommendation edge cases on small hand-built tables."""

from __future__ import annotations

from motorlens.operators import recommend

MARKET = "url string, carmodel string, type_of_vehicle string, price double, monthly_installment double, coe_months_left double, engine_cap double, power double, curb_weight double, mileage double, car_age_years double"
REQUESTS = "request_id long, mode string, vehicle_type string, min_coe_months int, max_monthly_budget double, max_price double, target_type string, max_budget double, top_k int, engine_cap double, power double, curb_weight double, mileage double, car_age_years double, arf double, coe double, coe_months_left double"


def market(spark):
    # Listings made up for the test.
    return spark.createDataFrame(
        [
            ("a", "A", "SUV", 50000.0, 500.0, 60.0, 1500.0, 100.0, 1300.0, 50000.0, 3.0),
            ("b", "B", "SUV", 60000.0, 600.0, 59.0, 2000.0, 150.0, 1500.0, None, 5.0),
            ("c", "C", "Van", 40000.0, 400.0, 90.0, 1800.0, 120.0, 1700.0, 80000.0, 2.0),
        ],
        MARKET,
    )


def requests(spark, rows):
    return spark.createDataFrame(rows, REQUESTS)


def base(rid, mode="recommend", vt=None, mn=None, budget=None, price=None, target=None, max_budget=None, k=5):
    return (rid, mode, vt, mn, budget, price, target, max_budget, k, 1500.0, 100.0, 1300.0, 50000.0, 3.0, 10000.0, 40000.0, 60.0)


def test_constraints_turn_off_and_match(spark):
    reqs = requests(
        spark,
        [
            base(1, vt=" suv ", mn=60),
            base(2, vt="", mn=0, budget=0.0, price=0.0),
            base(3, vt="No Such Type"),
            base(4, mn=None, budget=550.0),
        ],
    )
    pairs = {(r.request_id, r.url) for r in recommend.match_constraints(market(spark), reqs).collect()}
    assert pairs == {(1, "a"), (2, "a"), (2, "b"), (2, "c"), (4, "a"), (4, "c")}
    funnel = {r.request_id: r for r in recommend.filter_funnel(market(spark), reqs).collect()}
    assert (funnel[1].n_start, funnel[1].n_after_type, funnel[1].n_after_months) == (3, 2, 1)
    assert funnel[3].n_after_type == 0 and funnel[3].n_after_price == 0


def test_single_candidate_scores_zero_and_no_candidates_keep_quote(spark):
    reqs = requests(spark, [base(1, vt="van"), base(2, vt="No Such Type")])
    ranked = recommend.recommend_replacements(market(spark), reqs).collect()
    assert [(r.request_id, r.url, r.similarity_score) for r in ranked] == [(1, "c", 0.0)]
    summary = {r.request_id: r for r in recommend.recommendation_summary(market(spark), reqs).collect()}
    assert summary[2].candidates == 0 and summary[2].scrap_value > 0


def test_scores_in_unit_interval_and_ties_by_url(spark):
    reqs = requests(spark, [base(1, k=20)])
    ranked = recommend.recommend_replacements(market(spark), reqs).orderBy("rank").collect()
    assert [r.rank for r in ranked] == [1, 2, 3]
    assert all(0.0 <= r.similarity_score <= 1.0 for r in ranked)
    keys = [(-r.similarity_score, r.url) for r in ranked]
    assert keys == sorted(keys)


def test_explore_and_unmatched(spark):
    reqs = requests(
        spark,
        [
            base(1, mode="explore", target="SUV", max_budget=55000.0),
            base(2, mode="explore", target="Hovercraft"),
            base(3, mode="explore", target=None),
        ],
    )
    rows = recommend.explore_category(market(spark), reqs).collect()
    assert [(r.request_id, r.url, r.total_in_category) for r in rows] == [(1, "a", 1)]
    unmatched = recommend.explore_unmatched(market(spark), reqs).collect()
    assert [(r.request_id, r.available_types) for r in sorted(unmatched)] == [(2, ["SUV", "Van"]), (3, ["SUV", "Van"])]


def test_single_request_filters_and_lookup(spark):
    m = market(spark)
    assert {r.url for r in recommend.filter_vehicle_type(m, " suv ").collect()} == {"a", "b"}
    assert recommend.filter_vehicle_type(m, "").count() == 3
    assert {r.url for r in recommend.filter_months_left(m, 60).collect()} == {"a", "c"}
    assert recommend.filter_months_left(m, 0).count() == 3
    assert {r.url for r in recommend.filter_monthly_budget(m, 500.0).collect()} == {"a", "c"}
    assert {r.url for r in recommend.filter_max_price(m, 50000.0).collect()} == {"a", "c"}
    assert recommend.filter_max_price(m, None).count() == 3
    keys = spark.createDataFrame([("c",), ("zzz",), ("c",)], "url string")
    assert [r.url for r in recommend.lookup_listings(m, keys).collect()] == ["c"]


def test_browse_pages(spark):
    rows = recommend.browse_catalog(market(spark), sort_by="price", sort_order="desc", page_size=2).orderBy("position")
    got = [(r.url, r.page_no, r.position) for r in rows.collect()]
    assert got == [("b", 1, 1), ("a", 1, 2), ("c", 2, 3)]
    unknown = recommend.browse_catalog(market(spark), sort_by="no_such_column").orderBy("position").collect()
    assert [r.url for r in unknown] == ["a", "b", "c"]
