-- Rolling statistics of delivered batch CPU per phase.
WITH batches AS (
    SELECT CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase, total_grid_calls,
           CASE WHEN isnan(cpu_time_seconds) THEN NULL ELSE cpu_time_seconds END AS cpu_time_seconds, cnt
    FROM (SELECT DISTINCT * FROM batch_summary)
),
r AS (SELECT *,
        CASE WHEN count(cpu_time_seconds) OVER w >= 3 THEN median(cpu_time_seconds) OVER w END AS med_cpu_time_seconds,
        CASE WHEN count(cpu_time_seconds) OVER w >= 3 THEN stddev_samp(cpu_time_seconds) OVER w END AS sd_cpu_time_seconds
    FROM batches
    WINDOW w AS (PARTITION BY phase ORDER BY eodDate, total_grid_calls NULLS FIRST, cpu_time_seconds NULLS FIRST, cnt NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT eodDate, phase, cpu_time_seconds, med_cpu_time_seconds AS roll_med, sd_cpu_time_seconds AS roll_std,
       CASE WHEN cpu_time_seconds IS NOT NULL AND sd_cpu_time_seconds > 0 THEN (cpu_time_seconds - med_cpu_time_seconds) / sd_cpu_time_seconds END AS z, coalesce(round(CASE WHEN cpu_time_seconds IS NOT NULL AND sd_cpu_time_seconds > 0 THEN (cpu_time_seconds - med_cpu_time_seconds) / sd_cpu_time_seconds END, 9) > 2, false) AS flag
FROM r
