-- Peer test of each instrument row against its slice.
WITH rows AS (
    SELECT calc_id, CAST(eodDate AS DATE) AS eodDate, phase, secId,
           calls AS num_calls, CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time
    FROM (SELECT DISTINCT calc_id, eodDate, phase, secId, calls, cpuTime FROM calc_statistics)
    WHERE eodDate IS NOT NULL AND phase IS NOT NULL
),
peers AS (
    SELECT eodDate, phase, count(*) AS n,
           quantile_cont(num_calls, 0.25) AS p25_calls,
           quantile_cont(cpu_time, 0.9) AS p90_cpu
    FROM rows GROUP BY eodDate, phase
)
SELECT r.calc_id, r.eodDate, r.phase, p.p25_calls, p.p90_cpu, coalesce(p.n >= 2 AND r.num_calls < p.p25_calls AND r.cpu_time > p.p90_cpu, false) AS cross_anomaly FROM rows r JOIN peers p USING (eodDate, phase)
