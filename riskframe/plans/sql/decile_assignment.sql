WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scores AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
scored AS (SELECT s.*, a.label FROM scores s JOIN a_first a ON s.application_id = a.application_id WHERE a.label IS NOT NULL),
rk AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prob_bad DESC, application_id, scored_at) AS rank, count(*) OVER (PARTITION BY run_id) AS n FROM scored),
bk AS (SELECT *, CAST(floor(10 * (rank - 1) / n) + 1 AS INTEGER) AS bucket FROM rk)
SELECT application_id, prob_bad, label, rank, bucket FROM bk WHERE run_id = 'lr_full_final'
