WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
a_lab AS (SELECT * FROM a_first WHERE label IS NOT NULL),
b_lab AS (SELECT * FROM b_first WHERE label IS NOT NULL),
merged AS (SELECT coalesce(a.application_id, b.application_id) AS application_id, a.age, a.gender, a.marital_status, a.dependents, a.income, a.education, a.profession, a.residence_type, a.months_residence, a.months_company, a.label, b.dpd90_6m, b.dpd60_6m, b.dpd30_6m, b.dpd90_12m, b.dpd60_12m, b.dpd30_12m, b.cc_util_12m, b.trades_6m, b.trades_12m, b.pl_trades_6m, b.pl_trades_12m, b.inquiries_6m, b.inquiries_12m, b.home_loan, b.outstanding_balance, b.total_trades, b.auto_loan FROM a_lab a FULL OUTER JOIN b_lab b ON a.application_id = b.application_id),
p AS (SELECT '6m' AS "window", dpd30_6m AS from_count, dpd60_6m AS to_count FROM merged WHERE dpd30_6m IS NOT NULL AND dpd60_6m IS NOT NULL
UNION ALL SELECT '6m' AS "window", dpd60_6m AS from_count, dpd90_6m AS to_count FROM merged WHERE dpd60_6m IS NOT NULL AND dpd90_6m IS NOT NULL
UNION ALL SELECT '12m' AS "window", dpd30_12m AS from_count, dpd60_12m AS to_count FROM merged WHERE dpd30_12m IS NOT NULL AND dpd60_12m IS NOT NULL
UNION ALL SELECT '12m' AS "window", dpd60_12m AS from_count, dpd90_12m AS to_count FROM merged WHERE dpd60_12m IS NOT NULL AND dpd90_12m IS NOT NULL),
c AS (SELECT "window" AS w, from_count, to_count, count(*) AS n FROM p GROUP BY 1, 2, 3),
g AS (SELECT f.w, f.from_count, t.to_count FROM (SELECT DISTINCT w, from_count FROM c) f JOIN (SELECT DISTINCT w, to_count FROM c) t ON f.w = t.w),
full_grid AS (SELECT g.w, g.from_count, g.to_count, coalesce(c.n, 0) AS n FROM g LEFT JOIN c ON g.w = c.w AND g.from_count = c.from_count AND g.to_count = c.to_count)
SELECT w AS "window", CAST(from_count AS INTEGER) AS from_count, CAST(to_count AS INTEGER) AS to_count, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY w, from_count) AS share FROM full_grid
