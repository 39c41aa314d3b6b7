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
  FROM s2, caps WHERE trades_6m IS NOT NULL AND home_loan IS NOT NULL)
SELECT 'age' AS variable, count(age) AS n, quantile_cont(age, 0.05) AS p05, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75, quantile_cont(age, 0.95) AS p95, quantile_cont(age, 0.75) - quantile_cont(age, 0.25) AS iqr FROM clean
UNION ALL SELECT 'income' AS variable, count(income) AS n, quantile_cont(income, 0.05) AS p05, quantile_cont(income, 0.25) AS p25, quantile_cont(income, 0.5) AS p50, quantile_cont(income, 0.75) AS p75, quantile_cont(income, 0.95) AS p95, quantile_cont(income, 0.75) - quantile_cont(income, 0.25) AS iqr FROM clean
UNION ALL SELECT 'dependents' AS variable, count(dependents) AS n, quantile_cont(dependents, 0.05) AS p05, quantile_cont(dependents, 0.25) AS p25, quantile_cont(dependents, 0.5) AS p50, quantile_cont(dependents, 0.75) AS p75, quantile_cont(dependents, 0.95) AS p95, quantile_cont(dependents, 0.75) - quantile_cont(dependents, 0.25) AS iqr FROM clean
UNION ALL SELECT 'months_residence' AS variable, count(months_residence) AS n, quantile_cont(months_residence, 0.05) AS p05, quantile_cont(months_residence, 0.25) AS p25, quantile_cont(months_residence, 0.5) AS p50, quantile_cont(months_residence, 0.75) AS p75, quantile_cont(months_residence, 0.95) AS p95, quantile_cont(months_residence, 0.75) - quantile_cont(months_residence, 0.25) AS iqr FROM clean
UNION ALL SELECT 'months_company' AS variable, count(months_company) AS n, quantile_cont(months_company, 0.05) AS p05, quantile_cont(months_company, 0.25) AS p25, quantile_cont(months_company, 0.5) AS p50, quantile_cont(months_company, 0.75) AS p75, quantile_cont(months_company, 0.95) AS p95, quantile_cont(months_company, 0.75) - quantile_cont(months_company, 0.25) AS iqr FROM clean
UNION ALL SELECT 'cc_util_12m' AS variable, count(cc_util_12m) AS n, quantile_cont(cc_util_12m, 0.05) AS p05, quantile_cont(cc_util_12m, 0.25) AS p25, quantile_cont(cc_util_12m, 0.5) AS p50, quantile_cont(cc_util_12m, 0.75) AS p75, quantile_cont(cc_util_12m, 0.95) AS p95, quantile_cont(cc_util_12m, 0.75) - quantile_cont(cc_util_12m, 0.25) AS iqr FROM clean
UNION ALL SELECT 'cc_util_capped' AS variable, count(cc_util_capped) AS n, quantile_cont(cc_util_capped, 0.05) AS p05, quantile_cont(cc_util_capped, 0.25) AS p25, quantile_cont(cc_util_capped, 0.5) AS p50, quantile_cont(cc_util_capped, 0.75) AS p75, quantile_cont(cc_util_capped, 0.95) AS p95, quantile_cont(cc_util_capped, 0.75) - quantile_cont(cc_util_capped, 0.25) AS iqr FROM clean
UNION ALL SELECT 'outstanding_balance' AS variable, count(outstanding_balance) AS n, quantile_cont(outstanding_balance, 0.05) AS p05, quantile_cont(outstanding_balance, 0.25) AS p25, quantile_cont(outstanding_balance, 0.5) AS p50, quantile_cont(outstanding_balance, 0.75) AS p75, quantile_cont(outstanding_balance, 0.95) AS p95, quantile_cont(outstanding_balance, 0.75) - quantile_cont(outstanding_balance, 0.25) AS iqr FROM clean
UNION ALL SELECT 'balance_lakh' AS variable, count(balance_lakh) AS n, quantile_cont(balance_lakh, 0.05) AS p05, quantile_cont(balance_lakh, 0.25) AS p25, quantile_cont(balance_lakh, 0.5) AS p50, quantile_cont(balance_lakh, 0.75) AS p75, quantile_cont(balance_lakh, 0.95) AS p95, quantile_cont(balance_lakh, 0.75) - quantile_cont(balance_lakh, 0.25) AS iqr FROM clean
UNION ALL SELECT 'trades_6m' AS variable, count(trades_6m) AS n, quantile_cont(trades_6m, 0.05) AS p05, quantile_cont(trades_6m, 0.25) AS p25, quantile_cont(trades_6m, 0.5) AS p50, quantile_cont(trades_6m, 0.75) AS p75, quantile_cont(trades_6m, 0.95) AS p95, quantile_cont(trades_6m, 0.75) - quantile_cont(trades_6m, 0.25) AS iqr FROM clean
UNION ALL SELECT 'trades_12m' AS variable, count(trades_12m) AS n, quantile_cont(trades_12m, 0.05) AS p05, quantile_cont(trades_12m, 0.25) AS p25, quantile_cont(trades_12m, 0.5) AS p50, quantile_cont(trades_12m, 0.75) AS p75, quantile_cont(trades_12m, 0.95) AS p95, quantile_cont(trades_12m, 0.75) - quantile_cont(trades_12m, 0.25) AS iqr FROM clean
UNION ALL SELECT 'inquiries_12m' AS variable, count(inquiries_12m) AS n, quantile_cont(inquiries_12m, 0.05) AS p05, quantile_cont(inquiries_12m, 0.25) AS p25, quantile_cont(inquiries_12m, 0.5) AS p50, quantile_cont(inquiries_12m, 0.75) AS p75, quantile_cont(inquiries_12m, 0.95) AS p95, quantile_cont(inquiries_12m, 0.75) - quantile_cont(inquiries_12m, 0.25) AS iqr FROM clean
UNION ALL SELECT 'total_trades' AS variable, count(total_trades) AS n, quantile_cont(total_trades, 0.05) AS p05, quantile_cont(total_trades, 0.25) AS p25, quantile_cont(total_trades, 0.5) AS p50, quantile_cont(total_trades, 0.75) AS p75, quantile_cont(total_trades, 0.95) AS p95, quantile_cont(total_trades, 0.75) - quantile_cont(total_trades, 0.25) AS iqr FROM clean
