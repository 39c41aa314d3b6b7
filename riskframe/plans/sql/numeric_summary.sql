SELECT run_id, count(*) AS n, min(prob_bad) AS min, quantile_cont(prob_bad, 0.25) AS q1, quantile_cont(prob_bad, 0.5) AS median, avg(prob_bad) AS mean, quantile_cont(prob_bad, 0.75) AS q3, max(prob_bad) AS max
FROM (SELECT DISTINCT * FROM model_scores WHERE prob_bad IS NOT NULL) GROUP BY run_id
