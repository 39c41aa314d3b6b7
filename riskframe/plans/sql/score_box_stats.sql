WITH a_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY load_seq) AS rn FROM applicants) WHERE rn = 1),
x AS (SELECT label, least(greatest(prob_bad, 1e-12), 1 - 1e-12) AS p FROM (SELECT DISTINCT * FROM model_scores WHERE run_id = 'lr_full_final' AND prob_bad IS NOT NULL) JOIN a_first USING (application_id) WHERE label IS NOT NULL),
s AS (SELECT label, (400.0 - (20.0 / ln(2.0)) * ln(10.0)) + (20.0 / ln(2.0)) * ln((1 - p) / p) AS score FROM x),
q AS (SELECT label, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3 FROM s GROUP BY label)
SELECT label, n, q1, median, q3, min(score) FILTER (score >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(score) FILTER (score <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (score < q1 - 1.5 * (q3 - q1) OR score > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN q USING (label) GROUP BY label, n, q1, median, q3
