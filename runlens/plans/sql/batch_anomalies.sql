-- Delivered batches scored per phase.
WITH batches AS (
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
SELECT eodDate, phase, day_of_week, total_grid_calls, cpu_time_seconds, cnt, cpu_per_secId, cpu_z, secid_z, calls_z, batch_anomaly FROM flagged
