WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
a_lab AS (SELECT * FROM a_first WHERE label IS NOT NULL),
b_lab AS (SELECT * FROM b_first WHERE label IS NOT NULL),
merged AS (SELECT coalesce(a.application_id, b.application_id) AS application_id, a.age, a.gender, a.marital_status, a.dependents, a.income, a.education, a.profession, a.residence_type, a.months_residence, a.months_company, a.label, b.dpd90_6m, b.dpd60_6m, b.dpd30_6m, b.dpd90_12m, b.dpd60_12m, b.dpd30_12m, b.cc_util_12m, b.trades_6m, b.trades_12m, b.pl_trades_6m, b.pl_trades_12m, b.inquiries_6m, b.inquiries_12m, b.home_loan, b.outstanding_balance, b.total_trades, b.auto_loan FROM a_lab a FULL OUTER JOIN b_lab b ON a.application_id = b.application_id)
SELECT * FROM merged
