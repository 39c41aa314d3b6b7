WITH a AS (SELECT application_id, count(*) AS rows, min(load_seq) AS first_load_seq FROM applicants GROUP BY 1),
b AS (SELECT application_id, count(*) AS rows, min(load_seq) AS first_load_seq FROM bureau_reports GROUP BY 1)
SELECT application_id, 'applicant_only' AS side, rows, first_load_seq FROM a WHERE application_id NOT IN (SELECT application_id FROM b)
UNION ALL SELECT application_id, 'bureau_only', rows, first_load_seq FROM b WHERE application_id NOT IN (SELECT application_id FROM a)
