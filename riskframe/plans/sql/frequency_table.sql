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
f AS (SELECT 'age' AS variable, CAST(age AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY age
UNION ALL SELECT 'gender' AS variable, CAST(gender AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY gender
UNION ALL SELECT 'marital_status' AS variable, CAST(marital_status AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY marital_status
UNION ALL SELECT 'dependents' AS variable, CAST(dependents AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dependents
UNION ALL SELECT 'education' AS variable, CAST(education AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY education
UNION ALL SELECT 'profession' AS variable, CAST(profession AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY profession
UNION ALL SELECT 'residence_type' AS variable, CAST(residence_type AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY residence_type
UNION ALL SELECT 'months_residence' AS variable, CAST(months_residence AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY months_residence
UNION ALL SELECT 'months_company' AS variable, CAST(months_company AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY months_company
UNION ALL SELECT 'dpd90_6m' AS variable, CAST(dpd90_6m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dpd90_6m
UNION ALL SELECT 'dpd60_6m' AS variable, CAST(dpd60_6m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dpd60_6m
UNION ALL SELECT 'dpd30_6m' AS variable, CAST(dpd30_6m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dpd30_6m
UNION ALL SELECT 'dpd90_12m' AS variable, CAST(dpd90_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dpd90_12m
UNION ALL SELECT 'dpd60_12m' AS variable, CAST(dpd60_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dpd60_12m
UNION ALL SELECT 'dpd30_12m' AS variable, CAST(dpd30_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY dpd30_12m
UNION ALL SELECT 'cc_util_12m' AS variable, CAST(cc_util_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY cc_util_12m
UNION ALL SELECT 'trades_6m' AS variable, CAST(trades_6m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY trades_6m
UNION ALL SELECT 'trades_12m' AS variable, CAST(trades_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY trades_12m
UNION ALL SELECT 'pl_trades_6m' AS variable, CAST(pl_trades_6m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY pl_trades_6m
UNION ALL SELECT 'pl_trades_12m' AS variable, CAST(pl_trades_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY pl_trades_12m
UNION ALL SELECT 'inquiries_6m' AS variable, CAST(inquiries_6m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY inquiries_6m
UNION ALL SELECT 'inquiries_12m' AS variable, CAST(inquiries_12m AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY inquiries_12m
UNION ALL SELECT 'home_loan' AS variable, CAST(home_loan AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY home_loan
UNION ALL SELECT 'total_trades' AS variable, CAST(total_trades AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY total_trades
UNION ALL SELECT 'auto_loan' AS variable, CAST(auto_loan AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY auto_loan
UNION ALL SELECT 'age_band' AS variable, CAST(age_band AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY age_band
UNION ALL SELECT 'income_band' AS variable, CAST(income_band AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY income_band
UNION ALL SELECT 'months_residence_band' AS variable, CAST(months_residence_band AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY months_residence_band
UNION ALL SELECT 'months_company_band' AS variable, CAST(months_company_band AS VARCHAR) AS level, count(*) AS n FROM clean GROUP BY months_company_band)
SELECT variable, level, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY variable) AS share FROM f
