-- Instrument rows scored by both detectors: peers per (date, phase) and a
-- rolling cpu_time history per secId across phases.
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
),
hist AS (
    SELECT calc_id,
        count(cpu_time) OVER w AS k,
        median(cpu_time) OVER w AS med,
        stddev_samp(cpu_time) OVER w AS sd
    FROM rows WHERE secId IS NOT NULL
    WINDOW w AS (PARTITION BY secId ORDER BY eodDate, phase, calc_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
scored AS (
    SELECT r.*, dayname(r.eodDate) AS day_of_week,
        coalesce(p.n >= 2 AND r.num_calls < p.p25_calls AND r.cpu_time > p.p90_cpu, false) AS cross_anomaly,
        CASE WHEN h.k >= 3 THEN h.med END AS roll_med_cpu,
        CASE WHEN h.k >= 3 THEN h.sd END AS roll_std_cpu
    FROM rows r JOIN peers p USING (eodDate, phase) LEFT JOIN hist h USING (calc_id)
),
z AS (
    SELECT *, CASE WHEN cpu_time IS NOT NULL AND roll_std_cpu > 0
                   THEN (cpu_time - roll_med_cpu) / roll_std_cpu END AS zscore_cpu
    FROM scored
)
SELECT calc_id, eodDate, phase, secId, num_calls, cpu_time, day_of_week, cross_anomaly,
       roll_med_cpu, roll_std_cpu, zscore_cpu,
       coalesce(round(zscore_cpu, 9) > 2, false) AS ts_anomaly,
       cross_anomaly OR coalesce(round(zscore_cpu, 9) > 2, false) AS slow_trade
FROM z
