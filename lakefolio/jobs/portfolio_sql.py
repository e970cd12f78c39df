"""Reference SQL (DuckDB dialect) for the portfolio jobs, used as independent checks.

Each constant is a complete query over the raw tables registered as views
under their own names. ``SILVER_SQL`` restates the silver rules (chosen feed
response, conform, newest row per key) as common table expressions; the
query constants append their final SELECT to it.
"""

_NUM = ("CASE WHEN {c} IS NULL OR replace({c}, ' ', '') = '' THEN NULL "
        "WHEN regexp_full_match(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
        "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN CAST(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END")

_FIELDS = ["BAS_DD", "ISU_CD", "ISU_NM", "TDD_CLSPRC", "CMPPREVDD_PRC", "FLUC_RT", "NAV",
           "TDD_OPNPRC", "TDD_HGPRC", "TDD_LWPRC", "ACC_TRDVOL", "ACC_TRDVAL", "MKTCAP",
           "INVSTASST_NETASST_TOTAMT", "LIST_SHRS", "IDX_IND_NM", "OBJ_STKPRC_IDX",
           "CMPPREVDD_IDX", "FLUC_RT_IDX"]
_MARKET = ["tdd_clsprc", "cmpprevdd_prc", "fluc_rt", "nav", "tdd_opnprc", "tdd_hgprc",
           "tdd_lwprc", "acc_trdvol", "acc_trdval", "mktcap", "invstasst_netasst_totamt",
           "list_shrs", "obj_stkprc_idx", "cmpprevdd_idx", "fluc_rt_idx"]
_SHAPE = "{\"OutBlock_1\":[{" + ",".join(f"\"{f}\":\"VARCHAR\"" for f in _FIELDS) + "}]}"
_FALLBACK = ", ".join(f"('ETF{i:04d}')" for i in range(1, 21))

FEED_SQL = f"""
WITH ok AS (
  SELECT * FROM etf_feed_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bas_dd_api ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM ok) WHERE rn = 1
), parsed AS (
  SELECT fetch_id, bas_dd_api, coalesce(json_transform(body, '{_SHAPE}').OutBlock_1, []) AS recs FROM chosen
), idx AS (
  SELECT fetch_id, bas_dd_api, recs, unnest(generate_series(1, len(recs))) AS i FROM parsed WHERE len(recs) > 0
), recs AS (
  SELECT fetch_id, bas_dd_api, i - 1 AS position, {", ".join(f"recs[i].{f} AS {f.lower()}" for f in _FIELDS)} FROM idx
), fallback_codes(code) AS (VALUES {_FALLBACK}
), landing_trades AS (
  SELECT substr(bas_dd_api, 1, 4) || '-' || substr(bas_dd_api, 5, 2) || '-' || substr(bas_dd_api, 7, 2) AS bas_dd,
         isu_cd, isu_nm, idx_ind_nm, {", ".join(_MARKET)}, bas_dd_api, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS load_ts,
         'krx_api' AS source_sys
  FROM recs
  UNION ALL
  SELECT substr(bas_dd_api, 1, 4) || '-' || substr(bas_dd_api, 5, 2) || '-' || substr(bas_dd_api, 7, 2), code,
         NULL, NULL, {", ".join("NULL" for _ in _MARKET)}, bas_dd_api, TIMESTAMPTZ '2026-03-01 00:00:00+00',
         'local_fallback'
  FROM parsed, fallback_codes WHERE len(recs) = 0
), first_rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bas_dd_api, isu_cd ORDER BY position) AS rn FROM recs
                 WHERE substr(bas_dd_api, 7, 2) = '01') WHERE rn = 1
), landing_master AS (
  SELECT substr(bas_dd_api, 1, 4) || '-' || substr(bas_dd_api, 5, 2) || '-' || substr(bas_dd_api, 7, 2) AS bas_dd,
         isu_cd, isu_nm, idx_ind_nm, list_shrs, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS load_ts, 'krx_api' AS source_sys
  FROM first_rec
  UNION ALL
  SELECT substr(bas_dd_api, 1, 4) || '-' || substr(bas_dd_api, 5, 2) || '-' || substr(bas_dd_api, 7, 2), code,
         NULL, NULL, NULL, TIMESTAMPTZ '2026-03-01 00:00:00+00', 'local_fallback'
  FROM parsed, fallback_codes WHERE len(recs) = 0 AND substr(bas_dd_api, 7, 2) = '01'
)"""

_TRADE_SILVER_COLS = ["tdd_clsprc", "cmpprevdd_prc", "fluc_rt", "nav", "tdd_opnprc", "tdd_hgprc",
                      "tdd_lwprc", "acc_trdvol", "acc_trdval", "mktcap", "invstast_netast_totamt",
                      "list_shrs", "obj_stkprc_idx", "cmpprevdd_idx", "fluc_rt_idx"]


_TRADE_TIE_ORDER = ["isu_nm", *_TRADE_SILVER_COLS[:13], "idx_ind_nm", *_TRADE_SILVER_COLS[13:], "bas_dd_api"]


def _num(c: str) -> str:
    return _NUM.format(c=c)


SILVER_SQL = FEED_SQL + f"""
, s_trades_typed AS (
  SELECT bas_dd, isu_cd, isu_nm,
         {", ".join(f"{_num(m)} AS {s}" for m, s in zip(_MARKET, _TRADE_SILVER_COLS))},
         idx_ind_nm, bas_dd_api, load_ts
  FROM landing_trades WHERE isu_cd IS NOT NULL AND bas_dd IS NOT NULL
), s_trades AS (
  SELECT * EXCLUDE (rn, load_ts) FROM (SELECT *, row_number() OVER (PARTITION BY isu_cd, bas_dd ORDER BY
    load_ts DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _TRADE_TIE_ORDER)}) AS rn
    FROM s_trades_typed) WHERE rn = 1
), s_etf_master AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY isu_cd, bas_dd ORDER BY
    load_ts DESC NULLS LAST, isu_nm DESC NULLS LAST, idx_ind_nm DESC NULLS LAST, list_shrs DESC NULLS LAST,
    source_sys DESC NULLS LAST) AS rn
    FROM (SELECT bas_dd, isu_cd, isu_nm, idx_ind_nm, {_num('list_shrs')} AS list_shrs, load_ts, source_sys
          FROM landing_master WHERE isu_cd IS NOT NULL AND bas_dd IS NOT NULL)) WHERE rn = 1
), s_customers AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, bas_dd ORDER BY
    load_ts DESC NULLS LAST, birth_year DESC NULLS LAST, risk_profile_level DESC NULLS LAST,
    risk_profile_name DESC NULLS LAST, join_date DESC NULLS LAST, customer_grade DESC NULLS LAST,
    source_sys DESC NULLS LAST) AS rn
    FROM (SELECT bas_dd, customer_id, birth_year, risk_profile_level, risk_profile_name,
                 strftime(join_date, '%Y-%m-%d') AS join_date, customer_grade, load_ts, source_sys
          FROM customer_master WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL)) WHERE rn = 1
), s_cash AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, bas_dd ORDER BY
    load_ts DESC NULLS LAST, source_sys DESC NULLS LAST, cash_amt DESC NULLS LAST) AS rn
    FROM (SELECT customer_id, bas_dd, load_ts, source_sys, CAST(cash_amt AS DOUBLE) AS cash_amt
          FROM customer_cash_portfolio WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL)) WHERE rn = 1
), s_holdings AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, bas_dd, etf_code ORDER BY
    load_ts DESC NULLS LAST, source_sys DESC NULLS LAST, qty DESC NULLS LAST) AS rn
    FROM (SELECT customer_id, bas_dd, load_ts, source_sys, etf_code, CAST(qty AS DOUBLE) AS qty
          FROM customer_etf_portfolio WHERE customer_id IS NOT NULL AND bas_dd IS NOT NULL AND etf_code IS NOT NULL))
  WHERE rn = 1
), portfolio AS (
  SELECT m.bas_dd, m.customer_id, m.customer_grade, m.risk_profile_level, m.risk_profile_name, c.cash_amt,
         h.etf_code, e.isu_nm AS etf_name, e.idx_ind_nm, h.qty, t.tdd_clsprc, h.qty * t.tdd_clsprc AS etf_eval_amt,
         coalesce(c.cash_amt, 0) + coalesce(h.qty * t.tdd_clsprc, 0) AS est_total_asset
  FROM s_customers m
  LEFT JOIN s_cash c ON c.customer_id = m.customer_id AND c.bas_dd = m.bas_dd
  LEFT JOIN s_holdings h ON h.customer_id = m.customer_id AND h.bas_dd = m.bas_dd
  LEFT JOIN s_etf_master e ON e.isu_cd = h.etf_code AND e.bas_dd = m.bas_dd
  LEFT JOIN s_trades t ON t.isu_cd = h.etf_code AND t.bas_dd = m.bas_dd
), alloc_once AS (
  SELECT bas_dd, customer_id, customer_grade, risk_profile_name, coalesce(max(cash_amt), 0) AS cash_amt,
         coalesce(sum(coalesce(etf_eval_amt, 0)), 0) AS etf_eval_amt,
         coalesce(max(cash_amt), 0) + coalesce(sum(coalesce(etf_eval_amt, 0)), 0) AS total_asset
  FROM portfolio GROUP BY ALL
), holder_counts AS (
  SELECT bas_dd, etf_code, etf_name, idx_ind_nm, count(DISTINCT customer_id) AS holder_cnt
  FROM portfolio WHERE qty > 0 AND etf_name IS NOT NULL GROUP BY ALL
)"""

CUSTOMER_PORTFOLIO_DAILY_SQL = SILVER_SQL + "\nSELECT * FROM portfolio"

ASSET_ALLOCATION_DAILY_SQL = SILVER_SQL + """
SELECT bas_dd, customer_id, customer_grade, risk_profile_name, sum(coalesce(cash_amt, 0)) AS cash_amt,
       sum(coalesce(etf_eval_amt, 0)) AS etf_eval_amt, sum(coalesce(est_total_asset, 0)) AS total_asset
FROM portfolio GROUP BY ALL"""

ASSET_ALLOCATION_CASH_ONCE_SQL = SILVER_SQL + "\nSELECT * FROM alloc_once"

ETF_MARKET_DAILY_SQL = SILVER_SQL + """
SELECT bas_dd, isu_cd, isu_nm, idx_ind_nm, tdd_clsprc, nav, fluc_rt, acc_trdvol, acc_trdval, mktcap FROM s_trades"""

ETF_HOLDER_COUNTS_SQL = SILVER_SQL + "\nSELECT * FROM holder_counts"

TOP_HELD_ETFS_SQL = SILVER_SQL + """
SELECT * FROM holder_counts ORDER BY holder_cnt DESC, bas_dd, etf_code LIMIT 10"""

_BAND = ("CASE WHEN {v} IS NULL THEN NULL WHEN {v} < 10000000 THEN 'under_10m' "
         "WHEN {v} < 100000000 THEN '10m_100m' WHEN {v} < 1000000000 THEN '100m_1b' ELSE '1b_plus' END")

SUMMARY_SQL = SILVER_SQL + """
, summary_base AS (
  SELECT bas_dd, customer_id, max(customer_grade) AS customer_grade, max(risk_profile_name) AS risk_profile_name,
         count(*) FILTER (WHERE etf_code IS NOT NULL AND qty > 0) AS position_cnt,
         arg_min(etf_code, (-etf_eval_amt, etf_code)) FILTER (WHERE etf_eval_amt IS NOT NULL) AS largest_etf_code,
         coalesce(max(cash_amt), 0) AS cash_amt, coalesce(sum(etf_eval_amt), 0) AS etf_eval_amt
  FROM portfolio GROUP BY bas_dd, customer_id
), summary AS (
  SELECT bas_dd, customer_id, customer_grade, risk_profile_name, position_cnt, largest_etf_code, cash_amt,
         etf_eval_amt, cash_amt + etf_eval_amt AS total_asset,
         CASE WHEN cash_amt + etf_eval_amt <> 0 THEN cash_amt / (cash_amt + etf_eval_amt) END AS cash_weight,
         CASE WHEN cash_amt + etf_eval_amt <> 0 THEN etf_eval_amt / (cash_amt + etf_eval_amt) END AS etf_weight
  FROM summary_base
)"""

PORTFOLIO_SUMMARY_SQL = SUMMARY_SQL + "\nSELECT * FROM summary"

ASSET_DISTRIBUTION_SQL = SILVER_SQL + f"""
SELECT bas_dd, {_BAND.format(v='total_asset')} AS asset_band, count(*) AS customer_cnt,
       sum(total_asset) AS total_asset, sum(etf_eval_amt) AS etf_eval_amt
FROM alloc_once GROUP BY ALL"""

INVESTMENT_BY_RISK_SQL = SILVER_SQL + """
SELECT bas_dd, risk_profile_name, count(*) AS customer_cnt, sum(cash_amt) AS cash_amt,
       sum(etf_eval_amt) AS etf_eval_amt,
       CASE WHEN sum(cash_amt) + sum(etf_eval_amt) <> 0
            THEN sum(etf_eval_amt) / (sum(cash_amt) + sum(etf_eval_amt)) END AS etf_share
FROM alloc_once GROUP BY ALL"""

ETF_HOLDING_WEIGHTS_SQL = SILVER_SQL + """
, per_code AS (
  SELECT bas_dd, etf_code, max(etf_name) AS etf_name, sum(etf_eval_amt) AS etf_eval_amt
  FROM portfolio WHERE etf_eval_amt IS NOT NULL GROUP BY ALL
)
SELECT bas_dd, etf_code, etf_name, etf_eval_amt,
       CASE WHEN sum(etf_eval_amt) OVER (PARTITION BY bas_dd) <> 0
            THEN etf_eval_amt / sum(etf_eval_amt) OVER (PARTITION BY bas_dd) END AS weight
FROM per_code"""

POPULAR_ETFS_FOR_SEGMENT_SQL = SILVER_SQL + """
, held AS (
  SELECT * FROM portfolio WHERE qty > 0 AND etf_name IS NOT NULL AND customer_grade IS NOT NULL
                            AND risk_profile_name IS NOT NULL
), per_code AS (
  SELECT customer_grade, risk_profile_name, etf_code, count(DISTINCT customer_id) AS holder_cnt,
         arg_max(etf_name, bas_dd) AS etf_name
  FROM held GROUP BY ALL
)
SELECT customer_grade, risk_profile_name, rank, etf_code, etf_name, holder_cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_grade, risk_profile_name
                                    ORDER BY holder_cnt DESC, etf_code) AS INTEGER) AS rank FROM per_code)
WHERE rank <= 5"""

_LIMITS = {"VVIP": (50000000, 800000000, 7, 10, 50, 300), "VIP": (20000000, 300000000, 5, 7, 30, 200),
           "GOLD": (5000000, 120000000, 3, 5, 10, 120)}
_STD = (100000, 30000000, 1, 3, 1, 50)
_LIMIT_NAMES = ["min_cash", "max_cash", "min_etf", "max_etf", "min_qty", "max_qty"]
_LIMIT_TYPES = ["BIGINT", "BIGINT", "INTEGER", "INTEGER", "INTEGER", "INTEGER"]


def _limit_sql(i: int) -> str:
    whens = " ".join(f"WHEN g = '{g}' THEN {v[i]}" for g, v in _LIMITS.items())
    return f"CAST(CASE {whens} ELSE {_STD[i]} END AS {_LIMIT_TYPES[i]}) AS {_LIMIT_NAMES[i]}"


PROFILES_SQL = SILVER_SQL + f"""
, profiles AS (
  SELECT customer_id, bas_dd, g AS customer_grade, lv AS risk_profile_level,
         CASE lv WHEN 1 THEN '공격투자형' WHEN 2 THEN '적극투자형' WHEN 3 THEN '위험중립형'
                 WHEN 4 THEN '안정추구형' WHEN 5 THEN '안정형' END AS risk_profile_name,
         {", ".join(_limit_sql(i) for i in range(6))}
  FROM (SELECT *, coalesce(customer_grade, '일반') AS g, CAST(coalesce(risk_profile_level, 3) AS INTEGER) AS lv
        FROM s_customers)
)"""

CUSTOMER_PROFILE_DEFAULTS_SQL = PROFILES_SQL + "\nSELECT * FROM profiles"

HOLDING_SHORTFALL_SQL = PROFILES_SQL + """
, counts AS (SELECT customer_id, bas_dd, count(DISTINCT etf_code) AS hold_cnt FROM s_holdings GROUP BY ALL)
SELECT p.customer_id, p.bas_dd, p.customer_grade, coalesce(c.hold_cnt, 0) AS hold_cnt, p.min_etf, p.max_etf,
       CAST(greatest(p.min_etf - coalesce(c.hold_cnt, 0), 0) AS INTEGER) AS add_min,
       CAST(greatest(p.min_etf - coalesce(c.hold_cnt, 0),
                     CASE WHEN coalesce(c.hold_cnt, 0) < p.max_etf THEN 1 ELSE 0 END) AS INTEGER) AS add_if_buying
FROM profiles p LEFT JOIN counts c ON c.customer_id = p.customer_id AND c.bas_dd = p.bas_dd"""

INVESTMENT_BY_AGE_AND_ASSETS_SQL = SUMMARY_SQL + f"""
SELECT s.bas_dd, CAST(floor((CAST(substr(s.bas_dd, 1, 4) AS INTEGER) - m.birth_year) / 10) * 10 AS INTEGER) AS age_decade,
       {_BAND.format(v='s.total_asset')} AS asset_band, count(*) AS customer_cnt,
       CASE WHEN sum(s.total_asset) <> 0 THEN sum(s.etf_eval_amt) / sum(s.total_asset) END AS etf_share,
       avg(s.position_cnt) AS avg_position_cnt
FROM summary s LEFT JOIN s_customers m ON m.customer_id = s.customer_id AND m.bas_dd = s.bas_dd
GROUP BY 1, 2, 3"""

_PRICES = """
, days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-01-01', DATE '2026-02-28', INTERVAL 1 DAY) t(d)
), closes AS (SELECT isu_cd, CAST(bas_dd AS DATE) AS day, tdd_clsprc FROM s_trades WHERE tdd_clsprc IS NOT NULL
), prices AS (
  SELECT CAST(c.day AS VARCHAR) AS bas_dd, c.isu_cd, p.tdd_clsprc, CAST(p.day AS VARCHAR) AS price_dd
  FROM (SELECT * FROM (SELECT DISTINCT isu_cd FROM closes), days) c ASOF JOIN closes p ON c.isu_cd = p.isu_cd AND c.day >= p.day
)"""

ETF_TRADES_ASOF_PRICES_SQL = SILVER_SQL + _PRICES + "\nSELECT * FROM prices"

ETF_RISK_PROFILE_SQL = SILVER_SQL + """
, steps AS (
  SELECT *, tdd_clsprc / lag(tdd_clsprc) OVER w - 1 AS step, 1 - tdd_clsprc / max(tdd_clsprc) OVER w AS loss
  FROM s_trades WHERE tdd_clsprc > 0 WINDOW w AS (PARTITION BY isu_cd ORDER BY bas_dd)
)
SELECT isu_cd, last(isu_nm ORDER BY bas_dd), last(idx_ind_nm ORDER BY bas_dd), count(*), min(bas_dd), max(bas_dd),
  last(tdd_clsprc ORDER BY bas_dd) / first(tdd_clsprc ORDER BY bas_dd) - 1, stddev_samp(step), max(loss)
FROM steps GROUP BY isu_cd"""

_SNAPSHOTS = _PRICES + """
, snaps AS (
  SELECT customer_id, bas_dd, lag(bas_dd) OVER (PARTITION BY customer_id ORDER BY bas_dd) AS prev_dd
  FROM (SELECT DISTINCT customer_id, bas_dd FROM s_holdings)
), pairs AS (
  SELECT s.customer_id, s.bas_dd, s.prev_dd, c.etf_code, a.qty AS old_qty, b.qty AS new_qty,
    a.etf_code IS NOT NULL AS had, b.etf_code IS NOT NULL AS has, p.tdd_clsprc AS old_price, q.tdd_clsprc AS new_price
  FROM snaps s
  JOIN (SELECT DISTINCT customer_id, etf_code FROM s_holdings) c USING (customer_id)
  LEFT JOIN s_holdings a ON a.customer_id = s.customer_id AND a.bas_dd = s.prev_dd AND a.etf_code = c.etf_code
  LEFT JOIN s_holdings b ON b.customer_id = s.customer_id AND b.bas_dd = s.bas_dd AND b.etf_code = c.etf_code
  LEFT JOIN prices p ON p.isu_cd = c.etf_code AND p.bas_dd = s.prev_dd
  LEFT JOIN prices q ON q.isu_cd = c.etf_code AND q.bas_dd = s.bas_dd
  WHERE s.prev_dd IS NOT NULL
)"""

PORTFOLIO_VALUE_CHANGE_SQL = SILVER_SQL + _SNAPSHOTS + """
SELECT customer_id, bas_dd, prev_dd, v0, v1, m, v1 - v0 - m FROM (
  SELECT customer_id, bas_dd, prev_dd, coalesce(sum(old_qty * old_price), 0) AS v0, coalesce(sum(new_qty * new_price), 0) AS v1,
    coalesce(sum(old_qty * (new_price - old_price)), 0) AS m
  FROM pairs GROUP BY ALL)"""

ETF_NET_FLOWS_SQL = SILVER_SQL + _SNAPSHOTS + """
, changes AS (
  SELECT *, coalesce(new_qty, 0) - coalesce(old_qty, 0) AS d FROM pairs
  WHERE NOT (had AND old_qty IS NULL) AND NOT (has AND new_qty IS NULL)
)
SELECT bas_dd, etf_code, count(*) FILTER (d > 0), count(*) FILTER (d < 0), coalesce(sum(d) FILTER (d > 0), 0.0),
  coalesce(-sum(d) FILTER (d < 0), 0.0), sum(d) * max(new_price)
FROM changes WHERE d <> 0 GROUP BY ALL"""

ETF_RECOMMENDATIONS_SQL = SILVER_SQL + """
, held AS (SELECT customer_id, etf_code FROM s_holdings WHERE bas_dd = '2026-02-28' AND qty > 0
), holders AS (SELECT etf_code, count(*) AS n FROM held GROUP BY ALL
), alike AS (
  SELECT a.etf_code AS one, b.etf_code AS other, count(*) / sqrt(max(x.n) * max(y.n)) AS s
  FROM held a JOIN held b USING (customer_id) JOIN holders x ON x.etf_code = a.etf_code JOIN holders y ON y.etf_code = b.etf_code
  WHERE a.etf_code <> b.etf_code GROUP BY ALL
), listed AS (
  SELECT isu_cd, isu_nm FROM s_etf_master WHERE bas_dd = (SELECT max(bas_dd) FROM s_etf_master WHERE bas_dd <= '2026-02-28')
), scores AS (
  SELECT h.customer_id, s.other, l.isu_nm, round(sum(s.s), 9) AS score
  FROM held h JOIN alike s ON s.one = h.etf_code JOIN listed l ON l.isu_cd = s.other
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.customer_id = h.customer_id AND o.etf_code = s.other) GROUP BY ALL
)
SELECT customer_id, r, other, isu_nm, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, other) AS r FROM scores WHERE score > 0) WHERE r <= 5"""


PORTFOLIO_SUITABILITY_SQL = SILVER_SQL + _PRICES + """
, steps AS (
  SELECT a.isu_cd, a.bas_dd, a.tdd_clsprc AS p, b.tdd_clsprc AS q
  FROM prices a LEFT JOIN prices b ON b.isu_cd = a.isu_cd AND b.bas_dd::DATE = a.bas_dd::DATE - 1
), daily AS (
  SELECT customer_id, s.bas_dd, sum(qty * p) AS value, sum(qty * (p - q)) / nullif(sum(qty * q), 0) AS gained
  FROM s_holdings h JOIN steps s ON s.isu_cd = h.etf_code WHERE h.bas_dd = '2026-02-28' AND qty > 0 GROUP BY ALL
), risks AS (
  SELECT customer_id, max(value) FILTER (bas_dd = '2026-02-28') AS etf_value, stddev_samp(gained) AS volatility,
    min(gained) AS worst, first(bas_dd ORDER BY gained NULLS LAST, bas_dd) AS worst_dd
  FROM daily GROUP BY ALL HAVING count(gained) >= 2
), levels AS (
  SELECT customer_id, last(risk_profile_level ORDER BY bas_dd) AS level FROM s_customers WHERE bas_dd <= '2026-02-28' GROUP BY ALL
)
SELECT customer_id, level, etf_value, volatility, worst, worst_dd, median(volatility) OVER (PARTITION BY level)
FROM risks LEFT JOIN levels USING (customer_id)"""

ETF_STEADIER_ALTERNATIVES_SQL = SILVER_SQL + """
, returns AS (
  SELECT a.isu_cd, a.bas_dd, a.tdd_clsprc / b.tdd_clsprc - 1 AS r
  FROM s_trades a JOIN s_trades b ON b.isu_cd = a.isu_cd AND b.bas_dd::DATE = a.bas_dd::DATE - 1
  WHERE a.tdd_clsprc > 0 AND b.tdd_clsprc > 0
), risk AS (SELECT isu_cd, round(stddev_samp(r), 9) AS v FROM returns GROUP BY ALL
), listed AS (SELECT isu_cd, isu_nm FROM s_etf_master WHERE bas_dd = (SELECT max(bas_dd) FROM s_etf_master)
), alike AS (
  SELECT a.isu_cd, b.isu_cd AS alt, CASE WHEN stddev_pop(a.r) > 1e-12 AND stddev_pop(b.r) > 1e-12 THEN round(corr(a.r, b.r), 9) END AS c
  FROM returns a JOIN returns b USING (bas_dd) WHERE a.isu_cd <> b.isu_cd GROUP BY ALL HAVING count(*) >= 20
), ranked AS (
  SELECT a.isu_cd, row_number() OVER (PARTITION BY a.isu_cd ORDER BY c DESC, alt) AS rank, alt, isu_nm, c, x.v, y.v AS alt_v
  FROM alike a JOIN risk x ON x.isu_cd = a.isu_cd JOIN risk y ON y.isu_cd = alt JOIN listed l ON l.isu_cd = alt
  WHERE y.v < x.v AND c > 0
)
SELECT * FROM ranked WHERE rank <= 5"""
