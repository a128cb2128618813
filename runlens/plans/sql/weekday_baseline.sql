-- Median delivered CPU per phase and weekday.
WITH batches AS (
    SELECT CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase, total_grid_calls,
           CASE WHEN isnan(cpu_time_seconds) THEN NULL ELSE cpu_time_seconds END AS cpu_time_seconds, cnt
    FROM (SELECT DISTINCT * FROM batch_summary)
)
SELECT phase, dayname(eodDate) AS day_of_week, median(cpu_time_seconds) AS dow_cpu_median FROM batches GROUP BY ALL
