WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
rows AS (SELECT DISTINCT * FROM model_scores WHERE run_id = 'lr_full_final' AND prob_bad IS NOT NULL),
lab AS (SELECT r.*, a.label, b.outstanding_balance AS ead FROM rows r LEFT JOIN a_first a ON r.application_id = a.application_id LEFT JOIN b_first b ON r.application_id = b.application_id)
SELECT application_id, prob_bad, ((400.0 - (20.0 / ln(2.0)) * ln(10.0)) + (20.0 / ln(2.0)) * ln((1 - least(greatest(prob_bad, 1e-12), 1 - 1e-12)) / least(greatest(prob_bad, 1e-12), 1 - 1e-12))) AS score FROM rows
