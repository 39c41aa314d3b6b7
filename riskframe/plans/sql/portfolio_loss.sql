WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
b_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM bureau_reports) WHERE rn = 1),
rows AS (SELECT DISTINCT * FROM model_scores WHERE run_id = 'lr_full_final' AND prob_bad IS NOT NULL),
lab AS (SELECT r.*, a.label, b.outstanding_balance AS ead FROM rows r LEFT JOIN a_first a ON r.application_id = a.application_id LEFT JOIN b_first b ON r.application_id = b.application_id),
el AS (SELECT *, prob_bad * ead * 0.7 AS el FROM lab)
SELECT count(*) AS n, coalesce(sum(el), 0) AS total_el, coalesce(sum(el) FILTER (WHERE label = 1), 0) AS defaulter_el, count(*) FILTER (WHERE el IS NULL) AS n_missing_ead FROM el
