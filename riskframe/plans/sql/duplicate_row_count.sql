SELECT 'applicants' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT application_id, age, gender, marital_status, dependents, income, education, profession, residence_type, months_residence, months_company, label, received_at FROM applicants)) AS duplicate_rows FROM applicants
UNION ALL SELECT 'bureau_reports', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT application_id, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, cc_util_12m, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, outstanding_balance, total_trades, auto_loan, label FROM bureau_reports)) FROM bureau_reports
