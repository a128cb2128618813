-- Delivered against rebuilt batch totals, full outer join.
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
batches AS (
    SELECT CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase, total_grid_calls,
           CASE WHEN isnan(cpu_time_seconds) THEN NULL ELSE cpu_time_seconds END AS cpu_time_seconds, cnt
    FROM (SELECT DISTINCT * FROM batch_summary)
),
d AS (SELECT eodDate, phase, sum(cpu_time_seconds::DECIMAL(38,6))::DOUBLE AS delivered_cpu,
             sum(total_grid_calls)::BIGINT AS delivered_calls, sum(cnt)::BIGINT AS delivered_cnt
      FROM batches GROUP BY ALL)
SELECT coalesce(d.eodDate, r.eodDate) AS eodDate, coalesce(d.phase, r.phase) AS phase,
       d.delivered_cpu, r.cpu_time_seconds AS rebuilt_cpu,
       d.delivered_cpu - r.cpu_time_seconds AS cpu_diff,
       d.delivered_calls, r.total_grid_calls AS rebuilt_calls,
       d.delivered_calls - r.total_grid_calls AS calls_diff,
       d.delivered_cnt, r.cnt AS rebuilt_cnt,
       d.eodDate IS NOT NULL AND r.eodDate IS NOT NULL AS in_both
FROM d FULL OUTER JOIN rollup r ON d.eodDate = r.eodDate AND d.phase = r.phase
