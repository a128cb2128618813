-- Phase code, CPU and slow-trade flag of every distinct measurement.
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
    SELECT calc_id, cpu_time,
        CASE WHEN count(cpu_time) OVER w >= 3 THEN median(cpu_time) OVER w END AS med_cpu_time,
        CASE WHEN count(cpu_time) OVER w >= 3 THEN stddev_samp(cpu_time) OVER w END AS sd_cpu_time
    FROM rows WHERE secId IS NOT NULL
    WINDOW w AS (PARTITION BY secId ORDER BY eodDate, phase, calc_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
scored AS (
    SELECT r.*, coalesce(p.n >= 2 AND r.num_calls < p.p25_calls AND r.cpu_time > p.p90_cpu, false) AS cross_anomaly,
           h.med_cpu_time AS roll_med_cpu, h.sd_cpu_time AS roll_std_cpu,
           CASE WHEN r.cpu_time IS NOT NULL AND h.sd_cpu_time > 0
                THEN (r.cpu_time - h.med_cpu_time) / h.sd_cpu_time END AS zscore_cpu
    FROM rows r JOIN peers p USING (eodDate, phase) LEFT JOIN hist h USING (calc_id)
),
final AS (
    SELECT *, coalesce(round(zscore_cpu, 9) > 2, false) AS ts_anomaly
    FROM scored
),
stage AS (
    SELECT *, cross_anomaly OR ts_anomaly AS slow_trade,
           least(CASE WHEN cross_anomaly THEN 45 ELSE 0 END + CASE WHEN ts_anomaly THEN 45 ELSE 0 END
          + CASE WHEN round(zscore_cpu, 9) > 0 THEN least(floor(round(zscore_cpu, 9) / 5 * 10), 10) ELSE 0 END, 100)::INTEGER AS slow_score
    FROM final
),
allrows AS (SELECT DISTINCT calc_id, phase, CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time FROM calc_statistics),
codes AS (SELECT phase, (dense_rank() OVER (ORDER BY phase) - 1)::INTEGER AS phase_code FROM (SELECT DISTINCT phase FROM calc_statistics WHERE phase IS NOT NULL))
SELECT a.calc_id, a.phase, coalesce(c.phase_code, -1)::INTEGER AS phase_code, a.cpu_time, coalesce(s.slow_trade, false) AS slow_trade
FROM allrows a LEFT JOIN codes c USING (phase) LEFT JOIN stage s USING (calc_id)
