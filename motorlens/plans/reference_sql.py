"""Reference SQL stating what the deterministic jobs return.

Each constant is a DuckDB query over the collected tables registered as views
under their own names (``raw_listings``, ``owner_requests``, ...). Tests run
them next to the Spark jobs and compare results row by row. Rounding is done
on the decimal text of a double, which is how Spark rounds.
"""

from __future__ import annotations

# Round a double half away from zero on its shortest decimal text.
_ROUND = "CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


def _r(x: str, n: int = 2) -> str:
    return _ROUND.format(x=x, n=n)


_WS = "' \t\n\r\x0b\x0c '"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _measure(c: str) -> str:
    bare = f"regexp_replace({c}, '\\([^)]*\\)|[$,]', '', 'g')"
    num = f"regexp_extract({bare}, '(?i)^\\s*([0-9]+(?:\\.[0-9]+)?)\\s*(?:km|cc|kg|kw|/yr|as of today)?\\s*$', 1)"
    return f"CAST(nullif({num}, '') AS DOUBLE)"


def _reg_date(c: str) -> str:
    s = _trim(c)
    return f"""CASE
      WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN CAST(try_strptime({s}, '%d-%b-%Y') AS DATE)
      WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN CAST(try_strptime(
           regexp_replace({s}, '[0-9]{{2}}$', '') ||
           CASE WHEN CAST(right({s}, 2) AS INT) >= 69 THEN '19' ELSE '20' END || right({s}, 2), '%d-%b-%Y') AS DATE)
      WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE)
    END"""


FIRST_SIGHTINGS_CTE = """first_sightings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY snapshot_date, ingest_seq) AS rn
    FROM raw_listings) WHERE rn = 1
)"""

CLEAN_CTE = (
    FIRST_SIGHTINGS_CTE
    + """,
clean AS (
  SELECT url, ingest_seq, snapshot_date,
    """
    + f"""{_measure('price')} AS price,
    {_trim('transmission')} AS transmission,
    {_trim('fuel_type')} AS fuel_type,
    {_measure('curb_weight')} AS curb_weight,
    {_measure('power')} AS power,
    {_measure('road_tax')} AS road_tax,
    {_measure('coe')} AS coe,
    {_measure('omv')} AS omv,
    CAST(trunc({_measure('arf')}) AS INTEGER) AS arf,
    {_measure('mileage')} AS mileage,
    nullif({_measure('owners')}, 0) AS owners,
    {_trim('dealer')} AS dealer,
    {_measure('dereg_value')} AS dereg_value,
    {_measure('engine_cap')} AS engine_cap,
    {_reg_date('reg_date')} AS reg_date,
    {_trim('carmodel')} AS carmodel,
    {_trim('type_of_vehicle')} AS type_of_vehicle
  FROM first_sightings
)"""
)

LISTINGS_CTE = (
    CLEAN_CTE
    + """,
listings AS (
  SELECT *,
    date_diff('day', reg_date, DATE '2026-01-30') / 365.25 AS car_age_years,
    (3652.5 - date_diff('day', reg_date, DATE '2026-01-30')) / 30.44 AS coe_months_left,
    'web_listings' AS data_source,
    DATE '2026-01-30' AS ingestion_date
  FROM clean
)"""
)

_PARF = """CASE WHEN {age} < 5 THEN {arf} * 0.75e0 WHEN {age} < 6 THEN {arf} * 0.70e0
      WHEN {age} < 7 THEN {arf} * 0.65e0 WHEN {age} < 8 THEN {arf} * 0.60e0
      WHEN {age} < 9 THEN {arf} * 0.55e0 WHEN {age} < 10 THEN {arf} * 0.50e0 ELSE 0e0 END"""

VALUED_CTE = (
    LISTINGS_CTE
    + f""",
rebated AS (
  SELECT *,
    {_r(_PARF.format(age='car_age_years', arf='arf'))} AS parf_rebate,
    {_r('coe * greatest(coalesce(coe_months_left, 0e0), 0e0) / 120e0')} AS coe_rebate,
    {_r("price * CASE WHEN omv <= 20000e0 THEN 0.70e0 ELSE 0.60e0 END")} AS loan_amount
  FROM listings
),
valued AS (
  SELECT *,
    {_r('parf_rebate + coe_rebate')} AS scrap_value,
    {_r('loan_amount * 1.1946e0 / 84e0')} AS monthly_installment,
    {_r('loan_amount * 0.1946e0')} AS total_interest,
    {_r('price - loan_amount')} AS downpayment
  FROM rebated
),
finance AS (
  SELECT *,
    CASE WHEN coe_months_left > 0 THEN {_r('(price - scrap_value) / coe_months_left')} END AS monthly_depreciation
  FROM valued
),
market AS (
  SELECT * FROM finance WHERE price > 0 AND car_age_years >= 0
)"""
)

CLEAN_LISTINGS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

INGEST_LISTINGS = f"WITH {LISTINGS_CTE} SELECT * FROM listings"

VALUE_LISTINGS = f"""WITH {VALUED_CTE}
SELECT url, price, parf_rebate, coe_rebate, scrap_value, loan_amount, monthly_installment,
       total_interest, downpayment, monthly_depreciation
FROM finance"""

MERGE_SNAPSHOTS = f"WITH {FIRST_SIGHTINGS_CTE} SELECT * FROM first_sightings"

LATEST_SNAPSHOT = """SELECT * FROM raw_listings
WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_listings)"""

DEDUP_ROWS = """SELECT min(ingest_seq) AS ingest_seq, snapshot_date, collector, price, transmission, fuel_type,
  curb_weight, power, road_tax, coe, omv, arf, mileage, owners, dealer, dereg_value, engine_cap, reg_date,
  carmodel, type_of_vehicle, url, count(*) AS copies
FROM raw_listings
GROUP BY ALL"""

_NA = "coalesce(" + _trim("{c}") + " = 'N.A.', false)"

_REPAIRABLE = ("price", "curb_weight", "power", "road_tax", "coe", "omv", "arf", "mileage", "dereg_value", "engine_cap")
_KEYED = (
    "price",
    "transmission",
    "fuel_type",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "arf",
    "mileage",
    "owners",
    "dealer",
    "dereg_value",
    "engine_cap",
)


def _names(flags: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {f} THEN '{n}' END" for n, f in flags.items())
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


REPAIR_WORKLIST = f"""SELECT ingest_seq, url, missing_columns, CAST(len(missing_columns) AS INTEGER) AS missing_count
FROM (SELECT ingest_seq, url, {_names({c: _NA.format(c=c) for c in _REPAIRABLE})} AS missing_columns
      FROM raw_listings)
WHERE len(missing_columns) > 0"""

COMPLETENESS_GATE = f"""SELECT ingest_seq, url, absent_fields, len(absent_fields) = 0 AS is_complete
FROM (SELECT ingest_seq, url, {_names({c: f'{c} IS NULL' for c in _KEYED})} AS absent_fields FROM raw_listings)"""

QUARANTINE_ROWS = f"""SELECT ingest_seq, url,
  CASE WHEN coalesce({_trim('transmission')} = '', true) THEN 'missing_transmission' END AS reject_reason
FROM raw_listings"""

_USABLE = "({c} IS NOT NULL AND " + _trim("{c}") + " <> '' AND " + _trim("{c}") + " <> 'N.A.')"

BACKFILL_MISSING = (
    "WITH ordered AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY snapshot_date, ingest_seq) AS rn "
    "FROM raw_listings),\n"
    "base AS (SELECT * FROM ordered WHERE rn = 1),\n"
    + ",\n".join(
        f"late_{c} AS (SELECT url, arg_max({c}, struct_pack(d := snapshot_date, s := ingest_seq)) AS v "
        f"FROM ordered WHERE rn > 1 AND {_USABLE.format(c=c)} GROUP BY url)"
        for c in _REPAIRABLE
    )
    + ",\nfixed AS (SELECT base.ingest_seq, base.snapshot_date, base.scraped_at, base.collector, "
    + ", ".join(
        (
            f"CASE WHEN {_NA.format(c='base.' + c)} AND late_{c}.v IS NOT NULL THEN late_{c}.v ELSE base.{c} END AS {c}"
            if c in _REPAIRABLE
            else f"base.{c}"
        )
        for c in (
            "price",
            "transmission",
            "fuel_type",
            "curb_weight",
            "power",
            "road_tax",
            "coe",
            "omv",
            "arf",
            "mileage",
            "owners",
            "dealer",
            "dereg_value",
            "engine_cap",
            "reg_date",
            "carmodel",
            "type_of_vehicle",
            "url",
        )
    )
    + ", CAST("
    + " + ".join(
        f"CASE WHEN {_NA.format(c='base.' + c)} AND late_{c}.v IS NOT NULL THEN 1 ELSE 0 END" for c in _REPAIRABLE
    )
    + " AS INTEGER) AS repaired_count FROM base "
    + " ".join(f"LEFT JOIN late_{c} ON late_{c}.url = base.url" for c in _REPAIRABLE)
    + ")\nSELECT * FROM fixed"
)

INGEST_AUCTIONS = f"""SELECT _id, month, bidding_no, vehicle_class, quota,
  TRY_CAST(nullif(regexp_extract({_trim("replace(bids_success, ',', '')")}, '^([+-]?[0-9]{{1,18}})$', 1), '') AS INTEGER) AS bids_success,
  TRY_CAST(nullif(regexp_extract({_trim("replace(bids_received, ',', '')")}, '^([+-]?[0-9]{{1,18}})$', 1), '') AS INTEGER) AS bids_received,
  premium,
  CAST(year(try_strptime({_trim('month')} || '-01', '%Y-%m-%d')) AS INTEGER) AS coe_year,
  CAST(month(try_strptime({_trim('month')} || '-01', '%Y-%m-%d')) AS INTEGER) AS coe_month,
  DATE '2026-01-30' AS ingestion_date
FROM auction_results"""

LOAN_ELIGIBILITY = f"""WITH {LISTINGS_CTE},
dated AS (
  SELECT url, omv, CAST(reg_date + INTERVAL 10 YEAR AS DATE) AS expiry FROM listings
),
months AS (
  SELECT *, {_r("date_diff('day', DATE '2026-01-30', expiry) / 30.44", 0)} AS m FROM dated
)
SELECT url, strftime(expiry, '%Y-%m-%d') AS coe_expiry, m AS coe_months_left,
  least(m, 84e0) AS max_loan_months,
  CASE WHEN omv <= 20000e0 THEN 30e0 ELSE 40e0 END AS min_downpayment_pct,
  CASE WHEN omv <= 20000e0 THEN 70e0 ELSE 60e0 END AS max_loan_pct,
  coalesce(m <= 84, false) AS can_loan_full_coe
FROM months"""

_QUOTE_PARF = _PARF.format(age="coalesce(car_age_years, 0e0)", arf="coalesce(arf, 0e0)")
_QUOTE_COE = "coalesce(coe, 0e0) * greatest(coalesce(coe_months_left, 0e0), 0e0) / 120e0"

QUOTED_CTE = f"""quoted AS (
  SELECT *,
    {_r(_QUOTE_PARF)} AS parf_rebate,
    {_r(_QUOTE_COE)} AS coe_rebate,
    {_r(f'({_QUOTE_PARF}) + ({_QUOTE_COE})')} AS scrap_value
  FROM owner_requests
)"""

TRADE_IN_QUOTES = f"WITH {QUOTED_CTE} SELECT request_id, parf_rebate, coe_rebate, scrap_value FROM quoted"

FINANCIAL_PROFILES = f"""WITH {QUOTED_CTE},
priced AS (
  SELECT *, coalesce(price, 0e0) AS p, coalesce(coe_months_left, 0e0) AS mo,
    CASE WHEN coalesce(omv, 20000e0) <= 20000e0 THEN 0.70e0 ELSE 0.60e0 END AS loan_percent
  FROM quoted
),
loaned AS (SELECT *, {_r('p * loan_percent')} AS loan_amount FROM priced)
SELECT request_id, parf_rebate, coe_rebate, scrap_value, loan_percent, loan_amount,
  {_r('p - loan_amount')} AS downpayment,
  {_r('loan_amount * 1.1946e0 / 84e0')} AS monthly_installment,
  {_r('loan_amount * 0.1946e0')} AS total_interest,
  84 AS tenure_months,
  CASE WHEN mo > 0 THEN {_r('(p - scrap_value) / mo')} END AS monthly_depreciation
FROM loaned"""

REQUEST_CONSTRAINTS_CTE = f"""req AS (
  SELECT *,
    CASE WHEN {_trim('vehicle_type')} <> '' THEN lower({_trim('vehicle_type')}) END AS c_type,
    CASE WHEN min_coe_months <> 0 THEN CAST(min_coe_months AS DOUBLE) END AS c_min,
    CASE WHEN max_monthly_budget <> 0 THEN max_monthly_budget END AS c_budget,
    CASE WHEN max_price <> 0 THEN max_price END AS c_price
  FROM owner_requests WHERE mode = 'recommend'
)"""

_PASS_TYPE = "(r.c_type IS NULL OR lower(m.type_of_vehicle) = r.c_type)"
_PASS_MIN = "(r.c_min IS NULL OR m.coe_months_left >= r.c_min)"
_PASS_BUDGET = "(r.c_budget IS NULL OR m.monthly_installment <= r.c_budget)"
_PASS_PRICE = "(r.c_price IS NULL OR m.price <= r.c_price)"

CANDIDATES_CTE = f"""{REQUEST_CONSTRAINTS_CTE},
cand AS (
  SELECT r.request_id, m.* FROM req r JOIN market m
  ON {_PASS_TYPE} AND {_PASS_MIN} AND {_PASS_BUDGET} AND {_PASS_PRICE}
)"""

MATCH_CONSTRAINTS = f"""WITH {VALUED_CTE}, {CANDIDATES_CTE}
SELECT request_id, url, price, monthly_installment, coe_months_left FROM cand"""

FILTER_FUNNEL = f"""WITH {VALUED_CTE}, {REQUEST_CONSTRAINTS_CTE}
SELECT r.request_id,
  (SELECT count(*) FROM market) AS n_start,
  count(m.url) FILTER (WHERE {_PASS_TYPE}) AS n_after_type,
  count(m.url) FILTER (WHERE {_PASS_TYPE} AND {_PASS_MIN}) AS n_after_months,
  count(m.url) FILTER (WHERE {_PASS_TYPE} AND {_PASS_MIN} AND {_PASS_BUDGET}) AS n_after_budget,
  count(m.url) FILTER (WHERE {_PASS_TYPE} AND {_PASS_MIN} AND {_PASS_BUDGET} AND {_PASS_PRICE}) AS n_after_price
FROM req r LEFT JOIN market m ON true
GROUP BY r.request_id"""

_FEATURES = ("engine_cap", "power", "curb_weight", "mileage", "car_age_years")

RANGES_CTE = f"""{CANDIDATES_CTE},
stats AS (
  SELECT request_id, count(*) AS n,
    {", ".join(f"min({f}) AS min_{f}, max({f}) AS max_{f}" for f in _FEATURES)}
  FROM cand GROUP BY request_id
),
ranges AS (
  SELECT request_id, n,
    {", ".join(
        f"coalesce(min_{f}, 0e0) AS lo_{f}, CASE WHEN min_{f} IS NULL THEN 1e0 ELSE max_{f} END AS hi_{f}"
        for f in _FEATURES)}
  FROM stats
),
spans AS (
  SELECT *, {", ".join(f"CASE WHEN hi_{f} - lo_{f} = 0 THEN 1e0 ELSE hi_{f} - lo_{f} END AS span_{f}" for f in _FEATURES)}
  FROM ranges
)"""

CANDIDATE_RANGES = f"""WITH {VALUED_CTE}, {RANGES_CTE}
SELECT request_id, feature, min_value, max_value, range_value FROM (
  {" UNION ALL ".join(
      f"SELECT request_id, '{f}' AS feature, lo_{f} AS min_value, hi_{f} AS max_value, span_{f} AS range_value FROM spans"
      for f in _FEATURES)}
)"""


def _cosine(owner: str, cand: str) -> str:
    c = {f: f"((coalesce({cand}.{f}, s.lo_{f}) - s.lo_{f}) / s.span_{f})" for f in _FEATURES}
    o = {f: f"((coalesce({owner}.{f}, 0e0) - s.lo_{f}) / s.span_{f})" for f in _FEATURES}
    dot = "(" + " + ".join(f"{c[f]} * {o[f]}" for f in _FEATURES) + ")"
    nc = "(" + " + ".join(f"{c[f]} * {c[f]}" for f in _FEATURES) + ")"
    no = "(" + " + ".join(f"{o[f]} * {o[f]}" for f in _FEATURES) + ")"
    cos = f"CASE WHEN {nc} = 0 OR {no} = 0 THEN 0e0 ELSE {dot} / (sqrt({nc}) * sqrt({no})) END"
    return _r(f"least(greatest({cos}, 0e0), 1e0)", 4)


RECOMMEND_REPLACEMENTS = f"""WITH {VALUED_CTE}, {RANGES_CTE}, {QUOTED_CTE},
scored AS (
  SELECT c.request_id, c.url, c.carmodel, c.price, c.monthly_installment, c.coe_months_left,
    {_cosine('q', 'c')} AS similarity_score, q.scrap_value, q.top_k
  FROM cand c JOIN spans s USING (request_id) JOIN quoted q ON q.request_id = c.request_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity_score DESC, url) AS rank FROM scored
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, url, carmodel, price, monthly_installment, coe_months_left,
  similarity_score, {_r('price - scrap_value')} AS net_upgrade_cost
FROM ranked WHERE rank <= top_k"""

EXPLORE_CATEGORY = f"""WITH {VALUED_CTE}, {QUOTED_CTE},
req AS (
  SELECT *, lower({_trim('target_type')}) AS c_type,
    CASE WHEN max_budget <> 0 THEN max_budget END AS c_price
  FROM quoted WHERE mode = 'explore' AND {_trim('target_type')} <> ''
),
cand AS (
  SELECT r.request_id, m.* FROM req r JOIN market m
  ON lower(m.type_of_vehicle) = r.c_type AND (r.c_price IS NULL OR m.price <= r.c_price)
),
stats AS (
  SELECT request_id, count(*) AS n,
    {", ".join(f"min({f}) AS min_{f}, max({f}) AS max_{f}" for f in _FEATURES)}
  FROM cand GROUP BY request_id
),
ranges AS (
  SELECT request_id, n,
    {", ".join(
        f"coalesce(min_{f}, 0e0) AS lo_{f}, CASE WHEN min_{f} IS NULL THEN 1e0 ELSE max_{f} END AS hi_{f}"
        for f in _FEATURES)}
  FROM stats
),
spans AS (
  SELECT *, {", ".join(f"CASE WHEN hi_{f} - lo_{f} = 0 THEN 1e0 ELSE hi_{f} - lo_{f} END AS span_{f}" for f in _FEATURES)}
  FROM ranges
),
scored AS (
  SELECT c.request_id, c.url, c.price, {_cosine('q', 'c')} AS similarity_score,
    q.scrap_value, q.top_k, s.n
  FROM cand c JOIN spans s USING (request_id) JOIN req q ON q.request_id = c.request_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity_score DESC, url) AS rank FROM scored
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, url, price, similarity_score, scrap_value AS trade_in_discount,
  {_r('price - scrap_value')} AS estimated_cost_after_tradein, n AS total_in_category
FROM ranked WHERE rank <= top_k"""

CATALOG_STATS = f"""WITH {VALUED_CTE}
SELECT count(*) AS total_cars, list_sort(list_distinct(list(type_of_vehicle))) AS vehicle_types,
  min(price) AS price_min, max(price) AS price_max, {_r('avg(price)')} AS price_mean
FROM market"""

BROWSE_CATALOG = f"""WITH {VALUED_CTE},
numbered AS (
  SELECT url, carmodel, type_of_vehicle, price,
    row_number() OVER (ORDER BY price ASC NULLS LAST, url) AS position
  FROM market
)
SELECT url, CAST((position - 1) // 20 + 1 AS INTEGER) AS page_no, position, carmodel, type_of_vehicle, price
FROM numbered"""

_LISTING_FIELDS = (
    "price",
    "transmission",
    "fuel_type",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "arf",
    "mileage",
    "owners",
    "dealer",
    "dereg_value",
    "engine_cap",
    "reg_date",
    "carmodel",
    "type_of_vehicle",
    "url",
)

MISSING_VALUE_AUDIT = (
    "SELECT column_name, missing_count, "
    + _r("100e0 * missing_count / rows")
    + " AS missing_pct FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {_trim(c)} = 'N.A.') AS missing_count, "
        f"count(*) AS rows FROM raw_listings"
        for c in _LISTING_FIELDS
    )
    + ") WHERE missing_count > 0"
)

CARDINALITY_SUMMARY = """SELECT count(*) AS row_count, count(DISTINCT carmodel) AS distinct_models,
  count(DISTINCT dealer) AS distinct_dealers, count(DISTINCT fuel_type) AS distinct_fuel_types,
  count(DISTINCT carmodel) / count(*) AS models_per_row
FROM raw_listings"""

MEASURE_SUMMARY = f"""WITH {CLEAN_CTE}
{" UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS valid_count, {_r(f'100e0 * count({m}) / count(*)')} AS valid_pct, "
    f"min({m}) AS min_value, max({m}) AS max_value, quantile_cont({m}, 0.5) AS median, avg({m}) AS mean_value FROM clean"
    for m in ("price", "mileage"))}"""

AUCTIONS_CTE = f"auctions AS ({INGEST_AUCTIONS})"

AUCTION_COVERAGE = f"""WITH {AUCTIONS_CTE}
SELECT vehicle_class, count(*) AS rows, min(month) AS first_month, max(month) AS last_month
FROM auctions GROUP BY ROLLUP (vehicle_class)"""

AUCTION_PREMIUM_SERIES = f"""WITH {AUCTIONS_CTE}
SELECT month, vehicle_class, count(*) AS rounds, avg(premium) AS mean_premium
FROM auctions GROUP BY month, vehicle_class"""

_IMPUTED = ("mileage", "power", "road_tax", "engine_cap", "curb_weight", "coe")

IMPUTE_GROUP_MEDIAN = f"""WITH {LISTINGS_CTE},
g AS (SELECT type_of_vehicle, {", ".join(f"CAST(quantile_disc({m}, 0.5) AS DOUBLE) AS g_{m}" for m in _IMPUTED)}
      FROM listings WHERE type_of_vehicle IS NOT NULL GROUP BY type_of_vehicle),
o AS (SELECT {", ".join(f"CAST(quantile_disc({m}, 0.5) AS DOUBLE) AS o_{m}" for m in _IMPUTED)} FROM listings)
SELECT l.url, l.type_of_vehicle,
  {", ".join(f"coalesce(l.{m}, g.g_{m}, o.o_{m}) AS {m}" for m in _IMPUTED)},
  CAST({" + ".join(f"CASE WHEN l.{m} IS NULL AND coalesce(g.g_{m}, o.o_{m}) IS NOT NULL THEN 1 ELSE 0 END" for m in _IMPUTED)} AS INTEGER) AS imputed_count
FROM listings l LEFT JOIN g ON l.type_of_vehicle = g.type_of_vehicle CROSS JOIN o"""

PREMIUM_AT_REGISTRATION = f"""WITH {LISTINGS_CTE}, {AUCTIONS_CTE},
b AS (SELECT * FROM auctions WHERE vehicle_class = 'Category B'),
monthly AS (SELECT month, avg(premium) AS mean_premium FROM b GROUP BY month),
fallback AS (SELECT CAST(quantile_disc(premium, 0.5) AS DOUBLE) AS f FROM b)
SELECT l.url, strftime(l.reg_date, '%Y-%m') AS reg_month,
  CASE WHEN m.month IS NOT NULL THEN m.mean_premium ELSE fallback.f END AS coe_premium_at_reg,
  m.month IS NOT NULL AS premium_matched
FROM listings l LEFT JOIN monthly m ON strftime(l.reg_date, '%Y-%m') = m.month CROSS JOIN fallback"""

RATIO_FEATURES = f"""WITH {LISTINGS_CTE}
SELECT url,
  CASE WHEN car_age_years IS NOT NULL THEN mileage / greatest(car_age_years, 0.5e0) END AS mileage_per_year,
  CASE WHEN curb_weight IS NOT NULL THEN power / greatest(curb_weight, 1e0) END AS power_to_weight,
  CAST(arf AS DOUBLE) AS arf_double
FROM listings"""

_MONEY = "TRY_CAST(nullif(regexp_extract(regexp_replace({c}, '[^0-9.]', '', 'g'), '^([0-9]+(\\.[0-9]+)?)$', 1), '') AS DOUBLE)"

PROCESSED_CTE = f"""latest AS (
  SELECT * FROM raw_listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM raw_listings)
    AND transmission IS NOT NULL
),
dedup AS (
  SELECT min(ingest_seq) AS ingest_seq, {", ".join(_LISTING_FIELDS)} FROM latest GROUP BY ALL
),
dated AS (
  SELECT ingest_seq, url, price, arf, {_reg_date('reg_date')} AS reg_date FROM dedup
),
life AS (
  SELECT *, date_diff('day', DATE '2026-01-30', CAST(reg_date + INTERVAL 10 YEAR AS DATE)) AS d FROM dated
),
labelled AS (
  SELECT *,
    CASE WHEN d IS NULL OR d < 0 THEN 'Expired' ELSE format('{{}} yr {{}} mth', d // 365, (d % 365) // 30) END AS years_months_left,
    CASE WHEN d IS NULL OR d < 0 THEN NULL ELSE CAST(12 * (d // 365) + (d % 365) // 30 AS INTEGER) END AS months_left,
    {_MONEY.format(c='arf')} AS arf_val,
    {_MONEY.format(c='price')} AS price_numeric
  FROM life
),
rate AS (SELECT ten_year, five_year FROM renewal_rates WHERE category = 'A'),
processed AS (
  SELECT l.ingest_seq, l.url, l.price, l.arf, l.reg_date, l.years_months_left, l.months_left, l.arf_val,
    round_even(l.arf_val / 2, 0) AS dereg_val_at_10y,
    r.ten_year AS pqp_est_10y, r.five_year AS pqp_est_5y,
    round_even(l.arf_val / 2, 0) - r.ten_year AS extend_net_value_10y,
    round_even(l.arf_val / 2, 0) - r.five_year AS extend_net_value_5y,
    l.price_numeric,
    l.price_numeric - round_even(l.arf_val / 2, 0) AS cost_minus_dereg,
    CASE WHEN l.months_left <> 0 THEN (l.price_numeric - round_even(l.arf_val / 2, 0)) / l.months_left END
      AS monthly_consumption_worth
  FROM labelled l LEFT JOIN rate r ON true
)"""

PROCESS_SNAPSHOT = f"WITH {PROCESSED_CTE} SELECT * FROM processed"

LONG_LIFE_SHORTLIST = f"""WITH {PROCESSED_CTE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY months_left DESC, dereg_val_at_10y DESC NULLS LAST,
    monthly_consumption_worth ASC NULLS LAST, ingest_seq ASC) AS rank
  FROM processed WHERE months_left > 24
)
SELECT CAST(rank AS INTEGER) AS rank, ingest_seq, url, years_months_left, months_left, dereg_val_at_10y,
  monthly_consumption_worth, price_numeric
FROM ranked WHERE rank <= 20"""

QUALITY_CHECKLIST = f"""WITH {LISTINGS_CTE},
d AS (SELECT count(*) AS rows, count(DISTINCT url) AS urls FROM raw_listings),
l AS (SELECT count(*) AS n, count(price) AS priced,
        count(*) FILTER (WHERE price BETWEEN 50000 AND 500000) AS in_range,
        count(*) FILTER (WHERE coe = 0) AS coe_zero,
        count(*) FILTER (WHERE reg_date > DATE '2026-01-30') AS future,
        count(*) FILTER (WHERE mileage >= 500000) AS high_mileage FROM listings),
o AS (SELECT *, CASE WHEN rows > 0 THEN (rows - urls) / rows END AS dup_share,
        CASE WHEN priced > 0 THEN in_range / priced END AS price_share FROM d, l)
SELECT 'min_rows' AS rule, CAST(n AS DOUBLE) AS observed, n >= 10000 AS passed FROM o
UNION ALL SELECT 'duplicates', dup_share, coalesce(dup_share < 0.05, false) FROM o
UNION ALL SELECT 'price_range', price_share, coalesce(price_share >= 0.5, false) FROM o
UNION ALL SELECT 'coe_nonzero', CAST(coe_zero AS DOUBLE), coe_zero = 0 FROM o
UNION ALL SELECT 'no_future_dates', CAST(future AS DOUBLE), future = 0 FROM o
UNION ALL SELECT 'mileage_reasonable', CAST(high_mileage AS DOUBLE), high_mileage = 0 FROM o"""

_LISTING_TABLE_COLUMNS = (
    "url", "ingest_seq", "snapshot_date", "price", "transmission", "fuel_type", "curb_weight", "power",
    "road_tax", "coe", "omv", "arf", "mileage", "owners", "dealer", "dereg_value", "engine_cap", "reg_date",
    "carmodel", "type_of_vehicle", "car_age_years", "coe_months_left", "data_source", "ingestion_date",
)

_FLOAT_COLUMNS = (
    "price", "curb_weight", "power", "road_tax", "coe", "omv", "mileage", "owners",
    "dereg_value", "engine_cap", "car_age_years", "coe_months_left",
)


def _null_filter(c: str) -> str:
    return f"{c} IS NULL" + (f" OR isnan({c})" if c in _FLOAT_COLUMNS else "")


_NULL_SHARES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_null_filter(c)}) AS null_count, "
    + _r(f"CASE WHEN count(*) = 0 THEN 0e0 ELSE 100e0 * count(*) FILTER (WHERE {_null_filter(c)}) / count(*) END")
    + " AS null_pct FROM listings"
    for c in _LISTING_TABLE_COLUMNS
)

HIGH_NULL_COLUMNS = f"""WITH {LISTINGS_CTE}, shares AS ({_NULL_SHARES})
SELECT CAST(row_number() OVER (ORDER BY null_pct DESC, column_name) AS INTEGER) AS rank, column_name, null_pct
FROM shares WHERE null_pct > 5"""

PROFILE_OVERVIEW = f"""WITH {LISTINGS_CTE}, shares AS ({_NULL_SHARES})
SELECT (SELECT count(*) FROM listings) AS row_count, 24 AS column_count,
  CAST(count(*) FILTER (WHERE null_count > 0) AS INTEGER) AS columns_with_nulls,
  14 AS numeric_columns, 7 AS string_columns, 3 AS date_columns, 0 AS other_columns
FROM shares"""

INDEX_CATEGORIES = f"""WITH {VALUED_CTE},
vals AS (
  SELECT 'transmission' AS column_name, transmission AS value FROM market
  UNION ALL SELECT 'fuel_type', fuel_type FROM market
  UNION ALL SELECT 'type_of_vehicle', type_of_vehicle FROM market
),
counts AS (SELECT column_name, value, count(*) AS frequency FROM vals WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value COLLATE "C") - 1 AS INTEGER)
    AS category_index,
  CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_levels
FROM counts"""

_SENTINEL_MEASURES = ("price", "curb_weight", "power", "road_tax", "coe", "omv", "mileage", "dereg_value", "engine_cap")

STAGE_AUDIT = f"""WITH {LISTINGS_CTE},
bf AS ({BACKFILL_MISSING}),
im AS ({IMPUTE_GROUP_MEDIAN}),
pr AS ({PREMIUM_AT_REGISTRATION})
SELECT 'duplicates_removed' AS metric, CAST((SELECT count(*) FROM raw_listings) - (SELECT count(*) FROM clean) AS BIGINT) AS value
UNION ALL SELECT 'sentinels_nulled', CAST(sum({" + ".join(f"CASE WHEN {_NA.format(c=c)} THEN 1 ELSE 0 END" for c in _SENTINEL_MEASURES)}) AS BIGINT) FROM first_sightings
UNION ALL SELECT 'dates_unparsed', CAST(count(*) FILTER (WHERE reg_date IS NOT NULL AND ({_reg_date('reg_date')}) IS NULL) AS BIGINT) FROM first_sightings
UNION ALL SELECT 'rows_repaired', CAST(count(*) FILTER (WHERE repaired_count > 0) AS BIGINT) FROM bf
UNION ALL SELECT 'rows_invalid', CAST(count(*) FILTER (WHERE NOT coalesce(price > 0 AND car_age_years >= 0, false)) AS BIGINT) FROM listings
UNION ALL SELECT 'cells_imputed', CAST(coalesce(sum(imputed_count), 0) AS BIGINT) FROM im
UNION ALL SELECT 'premiums_defaulted', CAST(count(*) FILTER (WHERE NOT premium_matched) AS BIGINT) FROM pr"""

STREAM_COLLECTION_STATS = """SELECT count(*) AS row_count, count(DISTINCT carmodel) AS distinct_models,
  count(DISTINCT dealer) AS distinct_dealers
FROM raw_listings"""

STREAM_INGEST_LISTINGS = f"""WITH {LISTINGS_CTE}
SELECT url, ingest_seq, snapshot_date, price, transmission, fuel_type, curb_weight, power, road_tax, coe, omv, arf,
  mileage, owners, dealer, dereg_value, engine_cap, reg_date, carmodel, type_of_vehicle, car_age_years, coe_months_left
FROM listings"""

HOURLY_CTE = """hourly AS (
  SELECT collector, date_trunc('hour', scraped_at AT TIME ZONE 'UTC') AS bucket_start, count(*) AS rows
  FROM raw_listings GROUP BY ALL
)"""

INGEST_RATE = f"""WITH {HOURLY_CTE},
spans AS (SELECT collector, min(bucket_start) AS lo, max(bucket_start) AS hi FROM hourly GROUP BY collector),
series AS (
  SELECT collector, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS bucket_start FROM spans
),
filled AS (
  SELECT s.collector, s.bucket_start, CAST(coalesce(h.rows, 0) AS BIGINT) AS rows
  FROM series s LEFT JOIN hourly h USING (collector, bucket_start)
)
SELECT collector, bucket_start, rows, rows / 60e0 AS rate_per_min,
  avg(rows / 60e0) OVER (PARTITION BY collector ORDER BY bucket_start ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
    AS avg_rate_per_min
FROM filled"""

INGEST_PROGRESS = f"""WITH {HOURLY_CTE},
total AS (SELECT bucket_start, sum(rows) AS rows FROM hourly GROUP BY bucket_start),
series AS (
  SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 1 HOUR)) AS bucket_start FROM total
),
filled AS (
  SELECT s.bucket_start, CAST(coalesce(t.rows, 0) AS BIGINT) AS rows
  FROM series s LEFT JOIN total t USING (bucket_start)
),
running AS (
  SELECT *, CAST(sum(rows) OVER (ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
      AS cumulative_rows,
    avg(rows / 60e0) OVER (ORDER BY bucket_start ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_rate_per_min
  FROM filled
)
SELECT bucket_start, rows, cumulative_rows, 100e0 * cumulative_rows / 10000 AS progress_pct, avg_rate_per_min,
  CASE WHEN avg_rate_per_min > 0 AND cumulative_rows < 10000 THEN (10000 - cumulative_rows) / avg_rate_per_min END
    AS eta_minutes,
  [{", ".join(f"CASE WHEN cumulative_rows >= {m} THEN 'reached' WHEN cumulative_rows >= {0.9 * m} THEN 'near' ELSE 'pending' END" for m in (1000, 2500, 5000, 7500, 10000))}]
    AS milestone_status
FROM running"""

_KEYED_TEXT = ("transmission", "fuel_type", "dealer")

PAYLOAD_CTE = r"""scripts AS (
  SELECT page_id, url, html,
    list_filter(regexp_extract_all(html, '(?is)<script\b[^>]*>(.*?)</script\s*>', 1),
                lambda s: contains(s, 'success') AND contains(s, 'coe') AND contains(s, 'depreciation')) AS marked
  FROM listing_pages WHERE html IS NOT NULL
),
literals AS (
  SELECT page_id, url, marked[1] AS script,
    CASE WHEN regexp_matches(marked[1], '"((?:[^"\\]|\\.)*)"')
         THEN regexp_extract(marked[1], '"((?:[^"\\]|\\.)*)"', 1) END AS literal
  FROM scripts
),
payloads AS (
  SELECT page_id, url, json_extract_string(TRY_CAST('["' || literal || '"]' AS JSON), '$[0]') AS payload
  FROM literals
)"""


def _keyed_sql(key: str) -> str:
    pattern = f'(?i)(^|[^A-Za-z0-9_])"?{key}"?[ \t]*:[ \t]*"?([^"}}<\\n]*)'
    matches = f"regexp_extract_all(payload, '{pattern}', 2)"
    raw = f"coalesce({matches}[2], {matches}[1])" if key == "mileage" else f"{matches}[1]"
    s = _trim(f"regexp_replace({_trim(raw)}, '\\([^)]*\\)', '', 'g')")
    if key in _KEYED_TEXT:
        return f"{s} AS {key}"
    return f"CASE WHEN regexp_matches({s}, '[0-9]') THEN regexp_replace({s}, '[^0-9.]', '', 'g') ELSE {s} END AS {key}"


EXTRACT_PAYLOAD = f"""WITH {PAYLOAD_CTE}
SELECT page_id, payload, CASE WHEN payload IS NULL THEN 'no_payload' END AS reject_reason FROM payloads"""

KEYED_CTE = f"""keyed AS (
  SELECT page_id, url, {", ".join(_keyed_sql(k) for k in _KEYED)}
  FROM payloads WHERE payload IS NOT NULL
)"""

EXTRACT_KEYED_FIELDS = f"""WITH {PAYLOAD_CTE}, {KEYED_CTE}
SELECT page_id, {", ".join(_KEYED)} FROM keyed"""

_TYPE_REST = r"""CASE WHEN regexp_matches(payload, '(?is)(^|[^A-Za-z0-9_])"?type_of_vehicle"?\s*:\s*')
  THEN regexp_extract(payload, '(?is)(^|[^A-Za-z0-9_])"?type_of_vehicle"?\s*:\s*(.*)$', 2) END"""

IDENTITY_CTE = f"""typed AS (SELECT *, {_TYPE_REST} AS rest FROM payloads WHERE payload IS NOT NULL),
objects AS (SELECT *, regexp_extract(rest, '^(\\{{[^}}]*\\}})', 1) AS obj FROM typed),
ident AS (
  SELECT page_id,
    CASE WHEN regexp_matches(payload, '(?is)"car_model"\\s*:\\s*"([^"]*)"')
         THEN regexp_extract(payload, '(?is)"car_model"\\s*:\\s*"([^"]*)"', 1) END AS carmodel,
    CASE WHEN regexp_matches(payload, '(?is)"reg_date"\\s*:\\s*"([^"]*)"')
         THEN regexp_extract(payload, '(?is)"reg_date"\\s*:\\s*"([^"]*)"', 1) END AS reg_date,
    CASE WHEN rest IS NULL THEN NULL
         WHEN starts_with(rest, '{{') THEN
           CASE WHEN regexp_matches(obj, '[''"]text[''"]\\s*:\\s*[''"]')
                THEN {_trim("regexp_extract(obj, '[''\"]text[''\"]\\s*:\\s*[''\"]([^''\"]*)[''\"]', 1)")}
                ELSE {_trim("obj")} END
         WHEN starts_with(rest, '"') THEN {_trim("regexp_extract(rest, '^\"([^\"]*)\"', 1)")}
         ELSE {_trim("regexp_extract(rest, '^([^,\"}}\\r\\n]*)', 1)")} END AS type_of_vehicle
  FROM objects
)"""

EXTRACT_IDENTITY_FIELDS = f"""WITH {PAYLOAD_CTE}, {IDENTITY_CTE}
SELECT page_id, carmodel, reg_date, type_of_vehicle FROM ident"""

COLLECT_LISTINGS = f"""WITH {PAYLOAD_CTE}, {KEYED_CTE}, {IDENTITY_CTE}
SELECT k.page_id, k.url, {", ".join("k." + c for c in _KEYED)}, i.reg_date, i.carmodel, i.type_of_vehicle,
  {" AND ".join(f"k.{c} IS NOT NULL" for c in _KEYED)} AS is_complete
FROM keyed k JOIN ident i USING (page_id)"""


def _int_text(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({_trim(f'replace({x}, {chr(39)},{chr(39)}, {chr(39)}{chr(39)})')}, '^([+-]?[0-9]{{1,18}})$', 1), '') AS INTEGER)"


DOWNLOAD_AUCTIONS = f"""WITH p AS (SELECT fetch_id, request_offset, TRY_CAST(body AS JSON) AS j FROM auction_api_pages),
q AS (
  SELECT *, coalesce(TRY_CAST(json_extract(j, '$.success') AS BOOLEAN), false) AS success,
    coalesce(json_array_length(json_extract(j, '$.result.records')), 0) AS n,
    TRY_CAST(json_extract(j, '$.result.total') AS BIGINT) AS total
  FROM p
),
w AS (
  SELECT *,
    first(total) OVER (ORDER BY request_offset, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS t0,
    min(CASE WHEN success AND n > 0 THEN 1 ELSE 0 END)
      OVER (ORDER BY request_offset, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_ok,
    coalesce(sum(n) OVER (ORDER BY request_offset, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS gathered_before
  FROM q
),
kept AS (SELECT j FROM w WHERE all_ok = 1 AND (t0 IS NULL OR gathered_before < t0)),
recs AS (SELECT unnest(json_extract(j, '$.result.records[*]')) AS r FROM kept),
txt AS (
  SELECT json_extract_string(r, '$._id') AS _id, json_extract_string(r, '$.month') AS month,
    json_extract_string(r, '$.bidding_no') AS bidding_no, json_extract_string(r, '$.vehicle_class') AS vehicle_class,
    json_extract_string(r, '$.quota') AS quota, json_extract_string(r, '$.bids_success') AS bids_success,
    json_extract_string(r, '$.bids_received') AS bids_received, json_extract_string(r, '$.premium') AS premium
  FROM recs
)
SELECT {_int_text('_id')} AS _id, month, {_int_text('bidding_no')} AS bidding_no, vehicle_class,
  {_int_text('quota')} AS quota, {_int_text('bids_success')} AS bids_success,
  {_int_text('bids_received')} AS bids_received, {_int_text('premium')} AS premium
FROM txt"""


RECOMMENDATION_SUMMARY = f"""WITH {VALUED_CTE}, {CANDIDATES_CTE}, {QUOTED_CTE}
SELECT q.request_id, q.parf_rebate, q.coe_rebate, q.scrap_value, count(c.url) AS candidates
FROM quoted q LEFT JOIN cand c USING (request_id)
WHERE q.mode = 'recommend'
GROUP BY q.request_id, q.parf_rebate, q.coe_rebate, q.scrap_value"""

EXPLORE_UNMATCHED = f"""WITH {VALUED_CTE},
req AS (
  SELECT request_id, target_type, lower({_trim('target_type')}) AS c_type,
    CASE WHEN max_budget <> 0 THEN max_budget END AS c_price
  FROM owner_requests WHERE mode = 'explore'
),
counts AS (
  SELECT r.request_id, r.target_type, count(m.url) AS n
  FROM req r LEFT JOIN market m
    ON lower(m.type_of_vehicle) = r.c_type AND (r.c_price IS NULL OR m.price <= r.c_price)
  GROUP BY r.request_id, r.target_type
)
SELECT request_id, target_type,
  (SELECT list_sort(list_distinct(list(type_of_vehicle))) FROM market) AS available_types
FROM counts WHERE n = 0"""

CATALOG_PAGE = f"""WITH {VALUED_CTE},
numbered AS (
  SELECT url, carmodel, type_of_vehicle, price,
    row_number() OVER (ORDER BY price ASC NULLS LAST, url) AS position
  FROM market
)
SELECT url, CAST((position - 1) // 20 + 1 AS INTEGER) AS page_no, position, carmodel, type_of_vehicle, price,
  (SELECT count(*) FROM market) AS total_rows
FROM numbered WHERE position <= 20"""
