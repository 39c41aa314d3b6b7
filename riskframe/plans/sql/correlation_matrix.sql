WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
a_lab AS (SELECT * FROM a_first WHERE label IS NOT NULL),
b_lab AS (SELECT * FROM b_first WHERE label IS NOT NULL),
merged AS (SELECT coalesce(a.application_id, b.application_id) AS application_id, a.age, a.gender, a.marital_status, a.dependents, a.income, a.education, a.profession, a.residence_type, a.months_residence, a.months_company, a.label, b.dpd90_6m, b.dpd60_6m, b.dpd30_6m, b.dpd90_12m, b.dpd60_12m, b.dpd30_12m, b.cc_util_12m, b.trades_6m, b.trades_12m, b.pl_trades_6m, b.pl_trades_12m, b.inquiries_6m, b.inquiries_12m, b.home_loan, b.outstanding_balance, b.total_trades, b.auto_loan FROM a_lab a FULL OUTER JOIN b_lab b ON a.application_id = b.application_id),
k AS (SELECT * FROM merged WHERE dpd30_6m IS NOT NULL AND dpd60_6m IS NOT NULL AND dpd90_6m IS NOT NULL AND dpd30_12m IS NOT NULL AND dpd60_12m IS NOT NULL AND dpd90_12m IS NOT NULL)
SELECT 'dpd30_6m' AS col_a, 'dpd30_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT CASE WHEN var_samp(dpd30_6m) > 0 THEN 1.0 END FROM k) AS r
UNION ALL SELECT 'dpd30_6m' AS col_a, 'dpd60_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_6m, dpd60_6m) FROM k) AS r
UNION ALL SELECT 'dpd30_6m' AS col_a, 'dpd90_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_6m, dpd90_6m) FROM k) AS r
UNION ALL SELECT 'dpd30_6m' AS col_a, 'dpd30_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_6m, dpd30_12m) FROM k) AS r
UNION ALL SELECT 'dpd30_6m' AS col_a, 'dpd60_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_6m, dpd60_12m) FROM k) AS r
UNION ALL SELECT 'dpd30_6m' AS col_a, 'dpd90_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_6m, dpd90_12m) FROM k) AS r
UNION ALL SELECT 'dpd60_6m' AS col_a, 'dpd30_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_6m, dpd30_6m) FROM k) AS r
UNION ALL SELECT 'dpd60_6m' AS col_a, 'dpd60_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT CASE WHEN var_samp(dpd60_6m) > 0 THEN 1.0 END FROM k) AS r
UNION ALL SELECT 'dpd60_6m' AS col_a, 'dpd90_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_6m, dpd90_6m) FROM k) AS r
UNION ALL SELECT 'dpd60_6m' AS col_a, 'dpd30_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_6m, dpd30_12m) FROM k) AS r
UNION ALL SELECT 'dpd60_6m' AS col_a, 'dpd60_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_6m, dpd60_12m) FROM k) AS r
UNION ALL SELECT 'dpd60_6m' AS col_a, 'dpd90_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_6m, dpd90_12m) FROM k) AS r
UNION ALL SELECT 'dpd90_6m' AS col_a, 'dpd30_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_6m, dpd30_6m) FROM k) AS r
UNION ALL SELECT 'dpd90_6m' AS col_a, 'dpd60_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_6m, dpd60_6m) FROM k) AS r
UNION ALL SELECT 'dpd90_6m' AS col_a, 'dpd90_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT CASE WHEN var_samp(dpd90_6m) > 0 THEN 1.0 END FROM k) AS r
UNION ALL SELECT 'dpd90_6m' AS col_a, 'dpd30_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_6m, dpd30_12m) FROM k) AS r
UNION ALL SELECT 'dpd90_6m' AS col_a, 'dpd60_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_6m, dpd60_12m) FROM k) AS r
UNION ALL SELECT 'dpd90_6m' AS col_a, 'dpd90_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_6m, dpd90_12m) FROM k) AS r
UNION ALL SELECT 'dpd30_12m' AS col_a, 'dpd30_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_12m, dpd30_6m) FROM k) AS r
UNION ALL SELECT 'dpd30_12m' AS col_a, 'dpd60_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_12m, dpd60_6m) FROM k) AS r
UNION ALL SELECT 'dpd30_12m' AS col_a, 'dpd90_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_12m, dpd90_6m) FROM k) AS r
UNION ALL SELECT 'dpd30_12m' AS col_a, 'dpd30_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT CASE WHEN var_samp(dpd30_12m) > 0 THEN 1.0 END FROM k) AS r
UNION ALL SELECT 'dpd30_12m' AS col_a, 'dpd60_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_12m, dpd60_12m) FROM k) AS r
UNION ALL SELECT 'dpd30_12m' AS col_a, 'dpd90_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd30_12m, dpd90_12m) FROM k) AS r
UNION ALL SELECT 'dpd60_12m' AS col_a, 'dpd30_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_12m, dpd30_6m) FROM k) AS r
UNION ALL SELECT 'dpd60_12m' AS col_a, 'dpd60_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_12m, dpd60_6m) FROM k) AS r
UNION ALL SELECT 'dpd60_12m' AS col_a, 'dpd90_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_12m, dpd90_6m) FROM k) AS r
UNION ALL SELECT 'dpd60_12m' AS col_a, 'dpd30_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_12m, dpd30_12m) FROM k) AS r
UNION ALL SELECT 'dpd60_12m' AS col_a, 'dpd60_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT CASE WHEN var_samp(dpd60_12m) > 0 THEN 1.0 END FROM k) AS r
UNION ALL SELECT 'dpd60_12m' AS col_a, 'dpd90_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd60_12m, dpd90_12m) FROM k) AS r
UNION ALL SELECT 'dpd90_12m' AS col_a, 'dpd30_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_12m, dpd30_6m) FROM k) AS r
UNION ALL SELECT 'dpd90_12m' AS col_a, 'dpd60_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_12m, dpd60_6m) FROM k) AS r
UNION ALL SELECT 'dpd90_12m' AS col_a, 'dpd90_6m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_12m, dpd90_6m) FROM k) AS r
UNION ALL SELECT 'dpd90_12m' AS col_a, 'dpd30_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_12m, dpd30_12m) FROM k) AS r
UNION ALL SELECT 'dpd90_12m' AS col_a, 'dpd60_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT corr(dpd90_12m, dpd60_12m) FROM k) AS r
UNION ALL SELECT 'dpd90_12m' AS col_a, 'dpd90_12m' AS col_b, (SELECT count(*) FROM k) AS n, (SELECT CASE WHEN var_samp(dpd90_12m) > 0 THEN 1.0 END FROM k) AS r
