-- Mean of each job's ten newest durations.
WITH runs AS (SELECT DISTINCT * FROM job_runs),
latest AS (
    SELECT job, first(duration_seconds ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST)
           FILTER (WHERE duration_seconds IS NOT NULL) AS latest
    FROM runs GROUP BY job
),
baseline AS (
    SELECT job, avg(duration_seconds) AS baseline
    FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST) AS rn FROM runs) WHERE rn <= 10 GROUP BY job
)
SELECT job, baseline FROM baseline
