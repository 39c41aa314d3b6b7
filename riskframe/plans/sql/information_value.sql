WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
a_lab AS (SELECT * FROM a_first WHERE label IS NOT NULL),
b_lab AS (SELECT * FROM b_first WHERE label IS NOT NULL),
merged AS (SELECT coalesce(a.application_id, b.application_id) AS application_id, a.age, a.gender, a.marital_status, a.dependents, a.income, a.education, a.profession, a.residence_type, a.months_residence, a.months_company, a.label, b.dpd90_6m, b.dpd60_6m, b.dpd30_6m, b.dpd90_12m, b.dpd60_12m, b.dpd30_12m, b.cc_util_12m, b.trades_6m, b.trades_12m, b.pl_trades_6m, b.pl_trades_12m, b.inquiries_6m, b.inquiries_12m, b.home_loan, b.outstanding_balance, b.total_trades, b.auto_loan FROM a_lab a FULL OUTER JOIN b_lab b ON a.application_id = b.application_id),
s1 AS (SELECT * FROM merged WHERE coalesce(age NOT IN (0, -3), true) AND coalesce(income NOT IN (-0.5, 0), true) AND coalesce(gender <> '', true) AND coalesce(marital_status <> '', true) AND coalesce(education <> '', true) AND coalesce(profession <> '', true) AND coalesce(residence_type <> '', true) AND dependents IS NOT NULL),
s2 AS (SELECT * REPLACE (coalesce(cc_util_12m, 30) AS cc_util_12m) FROM s1),
caps AS (SELECT quantile_cont(cc_util_12m, 0.25) AS q1, quantile_cont(cc_util_12m, 0.75) AS q3, quantile_cont(cc_util_12m, 0.05) AS p5, quantile_cont(cc_util_12m, 0.95) AS p95 FROM s2),
clean AS (SELECT s2.*, CAST(CASE WHEN cc_util_12m < q1 - 1.5 * (q3 - q1) THEN p5 WHEN cc_util_12m > q3 + 1.5 * (q3 - q1) THEN p95 ELSE cc_util_12m END AS DOUBLE) AS cc_util_capped,
  CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN 'Youth' WHEN age < 61 THEN 'Adults' ELSE 'Seniors' END AS age_band,
  CASE WHEN income IS NULL THEN NULL WHEN income < 16 THEN 'Low' WHEN income < 31 THEN 'Middle' WHEN income < 45 THEN 'UpperMiddle' ELSE 'High' END AS income_band,
  CASE WHEN months_residence IS NULL THEN NULL WHEN months_residence < 25 THEN 'under_2y' WHEN months_residence < 61 THEN '2_to_5y' ELSE 'over_5y' END AS months_residence_band,
  CASE WHEN months_company IS NULL THEN NULL WHEN months_company < 25 THEN 'under_2y' WHEN months_company < 61 THEN '2_to_5y' ELSE 'over_5y' END AS months_company_band,
  outstanding_balance / 100000.0 AS balance_lakh
  FROM s2, caps WHERE trades_6m IS NOT NULL AND home_loan IS NOT NULL),
ln_ AS (SELECT 'age' AS variable, CASE WHEN (age IS NULL) THEN NULL ELSE CAST(age AS DOUBLE) END AS x, (age IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dependents' AS variable, CASE WHEN (dependents IS NULL) THEN NULL ELSE CAST(dependents AS DOUBLE) END AS x, (dependents IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'income' AS variable, CASE WHEN (income IS NULL) THEN NULL ELSE CAST(income AS DOUBLE) END AS x, (income IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'months_residence' AS variable, CASE WHEN (months_residence IS NULL) THEN NULL ELSE CAST(months_residence AS DOUBLE) END AS x, (months_residence IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'months_company' AS variable, CASE WHEN (months_company IS NULL) THEN NULL ELSE CAST(months_company AS DOUBLE) END AS x, (months_company IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dpd90_6m' AS variable, CASE WHEN (dpd90_6m IS NULL) THEN NULL ELSE CAST(dpd90_6m AS DOUBLE) END AS x, (dpd90_6m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dpd60_6m' AS variable, CASE WHEN (dpd60_6m IS NULL) THEN NULL ELSE CAST(dpd60_6m AS DOUBLE) END AS x, (dpd60_6m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dpd30_6m' AS variable, CASE WHEN (dpd30_6m IS NULL) THEN NULL ELSE CAST(dpd30_6m AS DOUBLE) END AS x, (dpd30_6m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dpd90_12m' AS variable, CASE WHEN (dpd90_12m IS NULL) THEN NULL ELSE CAST(dpd90_12m AS DOUBLE) END AS x, (dpd90_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dpd60_12m' AS variable, CASE WHEN (dpd60_12m IS NULL) THEN NULL ELSE CAST(dpd60_12m AS DOUBLE) END AS x, (dpd60_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'dpd30_12m' AS variable, CASE WHEN (dpd30_12m IS NULL) THEN NULL ELSE CAST(dpd30_12m AS DOUBLE) END AS x, (dpd30_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'cc_util_12m' AS variable, CASE WHEN (cc_util_12m IS NULL) THEN NULL ELSE CAST(cc_util_12m AS DOUBLE) END AS x, (cc_util_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'trades_6m' AS variable, CASE WHEN (trades_6m IS NULL) THEN NULL ELSE CAST(trades_6m AS DOUBLE) END AS x, (trades_6m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'trades_12m' AS variable, CASE WHEN (trades_12m IS NULL) THEN NULL ELSE CAST(trades_12m AS DOUBLE) END AS x, (trades_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'pl_trades_6m' AS variable, CASE WHEN (pl_trades_6m IS NULL) THEN NULL ELSE CAST(pl_trades_6m AS DOUBLE) END AS x, (pl_trades_6m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'pl_trades_12m' AS variable, CASE WHEN (pl_trades_12m IS NULL) THEN NULL ELSE CAST(pl_trades_12m AS DOUBLE) END AS x, (pl_trades_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'inquiries_6m' AS variable, CASE WHEN (inquiries_6m IS NULL) THEN NULL ELSE CAST(inquiries_6m AS DOUBLE) END AS x, (inquiries_6m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'inquiries_12m' AS variable, CASE WHEN (inquiries_12m IS NULL) THEN NULL ELSE CAST(inquiries_12m AS DOUBLE) END AS x, (inquiries_12m IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'home_loan' AS variable, CASE WHEN (home_loan IS NULL) THEN NULL ELSE CAST(home_loan AS DOUBLE) END AS x, (home_loan IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'outstanding_balance' AS variable, CASE WHEN (outstanding_balance IS NULL) THEN NULL ELSE CAST(outstanding_balance AS DOUBLE) END AS x, (outstanding_balance IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'total_trades' AS variable, CASE WHEN (total_trades IS NULL) THEN NULL ELSE CAST(total_trades AS DOUBLE) END AS x, (total_trades IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'auto_loan' AS variable, CASE WHEN (auto_loan IS NULL) THEN NULL ELSE CAST(auto_loan AS DOUBLE) END AS x, (auto_loan IS NULL) AS miss, label FROM clean),
lt_ AS (SELECT 'gender' AS variable, CASE WHEN (gender IS NULL) THEN NULL ELSE gender END AS t, (gender IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'marital_status' AS variable, CASE WHEN (marital_status IS NULL) THEN NULL ELSE marital_status END AS t, (marital_status IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'education' AS variable, CASE WHEN (education IS NULL) THEN NULL ELSE education END AS t, (education IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'profession' AS variable, CASE WHEN (profession IS NULL) THEN NULL ELSE profession END AS t, (profession IS NULL) AS miss, label FROM clean
UNION ALL SELECT 'residence_type' AS variable, CASE WHEN (residence_type IS NULL) THEN NULL ELSE residence_type END AS t, (residence_type IS NULL) AS miss, label FROM clean),
nn AS (SELECT variable, x, label FROM ln_ WHERE NOT miss),
sz AS (SELECT variable, count(*) AS n, count(DISTINCT x) AS nd, max(x) AS vmax FROM nn GROUP BY 1),
rk AS (SELECT variable, x, row_number() OVER (PARTITION BY variable ORDER BY x) AS r FROM nn),
cr AS (SELECT DISTINCT rk.variable, rk.x AS cut FROM rk JOIN sz ON rk.variable = sz.variable JOIN range(1, 10) t(j) ON rk.r = CAST(ceil(t.j * sz.n / 10.0) AS BIGINT)),
cuts AS (SELECT cr.variable, cr.cut FROM cr JOIN sz ON cr.variable = sz.variable WHERE sz.nd <> 2 UNION ALL SELECT variable, vmax FROM sz WHERE nd = 2),
bx AS (SELECT nn.*, (SELECT count(*) FROM cuts c WHERE c.variable = nn.variable AND c.cut <= nn.x) AS idx FROM nn),
nb AS (SELECT variable, idx, count(*) AS n, count(*) FILTER (WHERE label = 0) AS goods, count(*) FILTER (WHERE label = 1) AS bads, min(x) AS min_value, max(x) AS max_value FROM bx GROUP BY 1, 2),
nbn AS (SELECT nb.*, CAST(row_number() OVER (PARTITION BY variable ORDER BY idx) AS INTEGER) AS bin_no,
  (SELECT max(cut) FROM cuts c WHERE c.variable = nb.variable AND c.cut <= nb.min_value) AS lower,
  (SELECT min(cut) FROM cuts c WHERE c.variable = nb.variable AND c.cut > nb.max_value) AS upper FROM nb),
tb AS (SELECT variable, t AS level, count(*) AS n, count(*) FILTER (WHERE label = 0) AS goods, count(*) FILTER (WHERE label = 1) AS bads FROM lt_ WHERE NOT miss GROUP BY 1, 2),
tbn AS (SELECT tb.*, CAST(row_number() OVER (PARTITION BY variable ORDER BY level) AS INTEGER) AS bin_no FROM tb),
vb AS (SELECT variable, bin_no, lower, upper, min_value, max_value, CAST(NULL AS VARCHAR) AS level, false AS is_null_bin, n, goods, bads FROM nbn
  UNION ALL SELECT variable, bin_no, NULL, NULL, NULL, NULL, level, false, n, goods, bads FROM tbn),
mb AS (SELECT variable, count(*) AS n, count(*) FILTER (WHERE label = 0) AS goods, count(*) FILTER (WHERE label = 1) AS bads FROM (SELECT variable, label, miss FROM ln_ UNION ALL SELECT variable, label, miss FROM lt_) WHERE miss GROUP BY 1),
allbins AS (SELECT * FROM vb UNION ALL SELECT mb.variable, CAST(coalesce((SELECT max(bin_no) FROM vb WHERE vb.variable = mb.variable), 0) + 1 AS INTEGER), NULL, NULL, NULL, NULL, NULL, true, mb.n, mb.goods, mb.bads FROM mb),
tot AS (SELECT variable, sum(n) AS tn, sum(goods) AS tg, sum(bads) AS tbd FROM allbins GROUP BY 1),
woe AS (SELECT a.*, CAST(a.n AS DOUBLE) / t.tn AS share,
  CASE WHEN a.goods > 0 AND a.bads > 0 THEN ln((CAST(a.bads AS DOUBLE) / t.tbd) / (CAST(a.goods AS DOUBLE) / t.tg)) ELSE 0 END AS woe,
  CASE WHEN a.goods > 0 AND a.bads > 0 THEN (CAST(a.bads AS DOUBLE) / t.tbd - CAST(a.goods AS DOUBLE) / t.tg) * ln((CAST(a.bads AS DOUBLE) / t.tbd) / (CAST(a.goods AS DOUBLE) / t.tg)) ELSE 0 END AS iv_part
  FROM allbins a JOIN tot t ON a.variable = t.variable),
woec AS (SELECT *, sum(iv_part) OVER (PARTITION BY variable ORDER BY bin_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_iv FROM woe),
iv AS (SELECT variable, sum(iv_part) AS iv FROM woec GROUP BY 1),
ivr AS (SELECT variable, iv, CAST(row_number() OVER (ORDER BY iv DESC, variable) AS INTEGER) AS rank FROM iv)
SELECT variable, iv, rank FROM ivr
