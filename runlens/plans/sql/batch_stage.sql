-- Batches rolled up from the measurements and scored per phase in date order.
WITH rows AS (
    SELECT calc_id, CAST(eodDate AS DATE) AS eodDate, phase, secId,
           calls AS num_calls, CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time
    FROM (SELECT DISTINCT calc_id, eodDate, phase, secId, calls, cpuTime FROM calc_statistics)
    WHERE eodDate IS NOT NULL AND phase IS NOT NULL
),
rollup AS (
    SELECT eodDate, phase, sum(num_calls)::BIGINT AS total_grid_calls,
           sum(cpu_time::DECIMAL(38,6))::DOUBLE AS cpu_time_seconds,
           count(DISTINCT secId)::BIGINT AS cnt
    FROM rows GROUP BY eodDate, phase
),
costs AS (SELECT *, CASE WHEN cnt <> 0 THEN cpu_time_seconds / cnt END AS cpu_per_secId FROM rollup),
r1 AS (SELECT *,
        CASE WHEN count(cpu_time_seconds) OVER w >= 3 THEN median(cpu_time_seconds) OVER w END AS med_cpu_time_seconds,
        CASE WHEN count(cpu_time_seconds) OVER w >= 3 THEN stddev_samp(cpu_time_seconds) OVER w END AS sd_cpu_time_seconds
    FROM costs
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
r2 AS (SELECT *,
        CASE WHEN count(cpu_per_secId) OVER w >= 3 THEN median(cpu_per_secId) OVER w END AS med_cpu_per_secId,
        CASE WHEN count(cpu_per_secId) OVER w >= 3 THEN stddev_samp(cpu_per_secId) OVER w END AS sd_cpu_per_secId
    FROM r1
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
r3 AS (SELECT *,
        CASE WHEN count(total_grid_calls) OVER w >= 3 THEN median(total_grid_calls) OVER w END AS med_total_grid_calls,
        CASE WHEN count(total_grid_calls) OVER w >= 3 THEN stddev_samp(total_grid_calls) OVER w END AS sd_total_grid_calls
    FROM r2
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
s AS (
    SELECT eodDate, phase, dayname(eodDate) AS day_of_week, total_grid_calls, cpu_time_seconds, cnt, cpu_per_secId,
           CASE WHEN cpu_time_seconds IS NOT NULL AND sd_cpu_time_seconds > 0 THEN (cpu_time_seconds - med_cpu_time_seconds) / sd_cpu_time_seconds END AS cpu_z, CASE WHEN cpu_per_secId IS NOT NULL AND sd_cpu_per_secId > 0 THEN (cpu_per_secId - med_cpu_per_secId) / sd_cpu_per_secId END AS secid_z, CASE WHEN total_grid_calls IS NOT NULL AND sd_total_grid_calls > 0 THEN (total_grid_calls - med_total_grid_calls) / sd_total_grid_calls END AS calls_z
    FROM r3
)
SELECT *, coalesce(round(cpu_z, 9) > 2, false) OR coalesce(round(secid_z, 9) > 2, false)
          OR coalesce(round(calls_z, 9) > 2, false) AS batch_anomaly
FROM s
