-- Durations recomputed from start and end.
WITH runs AS (SELECT DISTINCT * FROM job_runs)
SELECT job, start_time, end_time, epoch_us(end_time - start_time) / 1e6 AS duration FROM runs
