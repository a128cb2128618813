-- Newest run of each job.
WITH runs AS (SELECT DISTINCT * FROM job_runs)
SELECT job, start_time, end_time, duration_seconds, status FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST) AS rn FROM runs) WHERE rn = 1 ORDER BY start_time DESC, job
