SELECT 'applicants' AS table_name, 'application_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE application_id IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE application_id IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE age IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) FILTER (WHERE trim(gender) = '') AS blanks, count(*) FILTER (WHERE gender IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'marital_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE marital_status IS NULL) AS nulls, count(*) FILTER (WHERE trim(marital_status) = '') AS blanks, count(*) FILTER (WHERE marital_status IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'dependents' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dependents IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dependents IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE income IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE income IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'education' AS column_name, count(*) AS rows, count(*) FILTER (WHERE education IS NULL) AS nulls, count(*) FILTER (WHERE trim(education) = '') AS blanks, count(*) FILTER (WHERE education IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'profession' AS column_name, count(*) AS rows, count(*) FILTER (WHERE profession IS NULL) AS nulls, count(*) FILTER (WHERE trim(profession) = '') AS blanks, count(*) FILTER (WHERE profession IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'residence_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE residence_type IS NULL) AS nulls, count(*) FILTER (WHERE trim(residence_type) = '') AS blanks, count(*) FILTER (WHERE residence_type IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'months_residence' AS column_name, count(*) AS rows, count(*) FILTER (WHERE months_residence IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE months_residence IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'months_company' AS column_name, count(*) AS rows, count(*) FILTER (WHERE months_company IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE months_company IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'label' AS column_name, count(*) AS rows, count(*) FILTER (WHERE label IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE label IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE received_at IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE received_at IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'loaded_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE loaded_at IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'applicants' AS table_name, 'load_seq' AS column_name, count(*) AS rows, count(*) FILTER (WHERE load_seq IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE load_seq IS NULL) > 0 AS has_missing FROM applicants
UNION ALL SELECT 'bureau_reports' AS table_name, 'application_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE application_id IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE application_id IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'dpd90_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dpd90_6m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dpd90_6m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'dpd60_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dpd60_6m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dpd60_6m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'dpd30_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dpd30_6m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dpd30_6m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'dpd90_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dpd90_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dpd90_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'dpd60_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dpd60_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dpd60_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'dpd30_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dpd30_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE dpd30_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'cc_util_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cc_util_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE cc_util_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'trades_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trades_6m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE trades_6m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'trades_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trades_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE trades_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'pl_trades_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pl_trades_6m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE pl_trades_6m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'pl_trades_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pl_trades_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE pl_trades_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'inquiries_6m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE inquiries_6m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE inquiries_6m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'inquiries_12m' AS column_name, count(*) AS rows, count(*) FILTER (WHERE inquiries_12m IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE inquiries_12m IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'home_loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE home_loan IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE home_loan IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'outstanding_balance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE outstanding_balance IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE outstanding_balance IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'total_trades' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_trades IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE total_trades IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'auto_loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE auto_loan IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE auto_loan IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'label' AS column_name, count(*) AS rows, count(*) FILTER (WHERE label IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE label IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'pulled_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pulled_at IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE pulled_at IS NULL) > 0 AS has_missing FROM bureau_reports
UNION ALL SELECT 'bureau_reports' AS table_name, 'load_seq' AS column_name, count(*) AS rows, count(*) FILTER (WHERE load_seq IS NULL) AS nulls, 0 AS blanks, count(*) FILTER (WHERE load_seq IS NULL) > 0 AS has_missing FROM bureau_reports
