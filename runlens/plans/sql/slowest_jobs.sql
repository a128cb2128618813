-- Top fifty jobs by mean duration.
WITH runs AS (SELECT DISTINCT * FROM job_runs),
s AS (SELECT job, avg(duration_seconds) AS avg_dur, count(*)::BIGINT AS runs FROM runs GROUP BY job),
r AS (SELECT row_number() OVER (ORDER BY avg_dur DESC NULLS LAST, job)::INTEGER AS rank, job, avg_dur, runs FROM s)
SELECT * FROM r WHERE rank <= 50
