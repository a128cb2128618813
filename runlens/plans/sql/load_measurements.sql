-- Clean instrument rows with their load time.
SELECT calc_id, CAST(eodDate AS DATE) AS eodDate, phase, secId, calls AS num_calls,
       CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time, loaded_at
FROM (SELECT DISTINCT * FROM calc_statistics) WHERE eodDate IS NOT NULL AND phase IS NOT NULL
