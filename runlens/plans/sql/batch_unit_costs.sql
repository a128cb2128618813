-- CPU per instrument and per call of delivered batches.
WITH batches AS (
    SELECT CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase, total_grid_calls,
           CASE WHEN isnan(cpu_time_seconds) THEN NULL ELSE cpu_time_seconds END AS cpu_time_seconds, cnt
    FROM (SELECT DISTINCT * FROM batch_summary)
)
SELECT eodDate, phase, cpu_time_seconds, CASE WHEN cnt <> 0 THEN cpu_time_seconds / cnt END AS cpu_per_secId, CASE WHEN total_grid_calls <> 0 THEN cpu_time_seconds / total_grid_calls END AS cpu_per_call FROM batches
