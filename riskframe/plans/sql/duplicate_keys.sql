SELECT 'applicants' AS table_name, application_id, count(*) AS copies, count(*) - 1 AS surplus, (SELECT count(*) FROM (SELECT DISTINCT application_id, age, gender, marital_status, dependents, income, education, profession, residence_type, months_residence, months_company, label, received_at FROM applicants x WHERE x.application_id = t.application_id)) AS versions FROM applicants t GROUP BY application_id HAVING count(*) >= 2
UNION ALL
SELECT 'bureau_reports' AS table_name, application_id, count(*) AS copies, count(*) - 1 AS surplus, (SELECT count(*) FROM (SELECT DISTINCT application_id, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, cc_util_12m, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, outstanding_balance, total_trades, auto_loan, label FROM bureau_reports x WHERE x.application_id = t.application_id)) AS versions FROM bureau_reports t GROUP BY application_id HAVING count(*) >= 2
