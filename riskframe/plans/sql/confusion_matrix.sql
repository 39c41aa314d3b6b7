WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
scores AS (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL),
scored AS (SELECT s.*, a.label FROM scores s JOIN a_first a ON s.application_id = a.application_id WHERE a.label IS NOT NULL),
cm AS (SELECT run_id, count(*) FILTER (WHERE label = 1 AND prob_bad >= 0.05) AS tp, count(*) FILTER (WHERE label = 1 AND prob_bad < 0.05) AS fn,
 count(*) FILTER (WHERE label = 0 AND prob_bad < 0.05) AS tn, count(*) FILTER (WHERE label = 0 AND prob_bad >= 0.05) AS fp FROM scored GROUP BY run_id)
SELECT * FROM cm
