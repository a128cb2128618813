-- Per-phase slow trades inside batches flagged on delivered totals.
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
    WINDOW w AS (PARTITION BY phase, secId ORDER BY eodDate, calc_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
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
batches AS (
    SELECT CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase, total_grid_calls,
           CASE WHEN isnan(cpu_time_seconds) THEN NULL ELSE cpu_time_seconds END AS cpu_time_seconds, cnt
    FROM (SELECT DISTINCT * FROM batch_summary)
),
costs AS (
    SELECT *, CASE WHEN cnt <> 0 THEN cpu_time_seconds / cnt END AS cpu_per_secId,
              CASE WHEN total_grid_calls <> 0 THEN cpu_time_seconds / total_grid_calls END AS cpu_per_call
    FROM batches
),
r1 AS (SELECT *,
        CASE WHEN count(cpu_time_seconds) OVER w >= 3 THEN median(cpu_time_seconds) OVER w END AS med_cpu_time_seconds,
        CASE WHEN count(cpu_time_seconds) OVER w >= 3 THEN stddev_samp(cpu_time_seconds) OVER w END AS sd_cpu_time_seconds
    FROM costs
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate, total_grid_calls NULLS FIRST, cpu_time_seconds NULLS FIRST, cnt NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
r2 AS (SELECT *,
        CASE WHEN count(cpu_per_secId) OVER w >= 3 THEN median(cpu_per_secId) OVER w END AS med_cpu_per_secId,
        CASE WHEN count(cpu_per_secId) OVER w >= 3 THEN stddev_samp(cpu_per_secId) OVER w END AS sd_cpu_per_secId
    FROM r1
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate, total_grid_calls NULLS FIRST, cpu_time_seconds NULLS FIRST, cnt NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
r3 AS (SELECT *,
        CASE WHEN count(total_grid_calls) OVER w >= 3 THEN median(total_grid_calls) OVER w END AS med_total_grid_calls,
        CASE WHEN count(total_grid_calls) OVER w >= 3 THEN stddev_samp(total_grid_calls) OVER w END AS sd_total_grid_calls
    FROM r2
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate, total_grid_calls NULLS FIRST, cpu_time_seconds NULLS FIRST, cnt NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
bscored AS (
    SELECT eodDate, phase, dayname(eodDate) AS day_of_week, total_grid_calls, cpu_time_seconds, cnt,
           cpu_per_secId, cpu_per_call,
           CASE WHEN cpu_time_seconds IS NOT NULL AND sd_cpu_time_seconds > 0 THEN (cpu_time_seconds - med_cpu_time_seconds) / sd_cpu_time_seconds END AS cpu_z, CASE WHEN cpu_per_secId IS NOT NULL AND sd_cpu_per_secId > 0 THEN (cpu_per_secId - med_cpu_per_secId) / sd_cpu_per_secId END AS secid_z, CASE WHEN total_grid_calls IS NOT NULL AND sd_total_grid_calls > 0 THEN (total_grid_calls - med_total_grid_calls) / sd_total_grid_calls END AS calls_z
    FROM r3
),
flagged AS (
    SELECT *, coalesce(round(cpu_z, 9) > 2, false) OR coalesce(round(secid_z, 9) > 2, false)
              OR coalesce(round(calls_z, 9) > 2, false) AS batch_anomaly
    FROM bscored
)
SELECT calc_id, s.eodDate, s.phase, secId, num_calls, cpu_time, slow_score FROM stage s SEMI JOIN (SELECT eodDate, phase FROM flagged WHERE batch_anomaly) f ON s.eodDate = f.eodDate AND s.phase = f.phase WHERE slow_trade
