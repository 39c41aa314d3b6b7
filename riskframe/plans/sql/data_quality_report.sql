SELECT 'applicants' AS table_name, count(*) AS rows, count(DISTINCT application_id) AS distinct_ids,
 (SELECT count(*) FROM (SELECT application_id FROM applicants GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
 count(*) - (SELECT count(*) FROM (SELECT DISTINCT application_id, age, gender, marital_status, dependents, income, education, profession, residence_type, months_residence, months_company, label, received_at FROM applicants)) AS duplicate_rows,
 count(*) FILTER (WHERE label IS NULL) AS null_labels, count(*) FILTER (WHERE age IN (0, -3)) AS bad_age,
 count(*) FILTER (WHERE income IN (-0.5, 0)) AS bad_income, count(*) FILTER (WHERE coalesce(gender = '', false) OR coalesce(marital_status = '', false) OR coalesce(education = '', false) OR coalesce(profession = '', false) OR coalesce(residence_type = '', false)) AS blank_text,
 (SELECT count(DISTINCT application_id) FROM applicants WHERE application_id NOT IN (SELECT application_id FROM bureau_reports)) AS unmatched_ids
FROM applicants
UNION ALL
SELECT 'bureau_reports', count(*), count(DISTINCT application_id),
 (SELECT count(*) FROM (SELECT application_id FROM bureau_reports GROUP BY 1 HAVING count(*) > 1)),
 count(*) - (SELECT count(*) FROM (SELECT DISTINCT application_id, dpd90_6m, dpd60_6m, dpd30_6m, dpd90_12m, dpd60_12m, dpd30_12m, cc_util_12m, trades_6m, trades_12m, pl_trades_6m, pl_trades_12m, inquiries_6m, inquiries_12m, home_loan, outstanding_balance, total_trades, auto_loan, label FROM bureau_reports)),
 count(*) FILTER (WHERE label IS NULL), 0, 0, 0,
 (SELECT count(DISTINCT application_id) FROM bureau_reports WHERE application_id NOT IN (SELECT application_id FROM applicants))
FROM bureau_reports
