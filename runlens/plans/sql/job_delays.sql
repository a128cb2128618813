-- Latest minus baseline per graph job.
WITH runs AS (SELECT DISTINCT * FROM job_runs),
latest AS (
    SELECT job, first(duration_seconds ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST)
           FILTER (WHERE duration_seconds IS NOT NULL) AS latest
    FROM runs GROUP BY job
),
baseline AS (
    SELECT job, avg(duration_seconds) AS baseline
    FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST) AS rn FROM runs) WHERE rn <= 10 GROUP BY job
),
edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges)
SELECT n.job, coalesce(l.latest, 0) AS latest, coalesce(b.baseline, 0) AS baseline, coalesce(l.latest, 0) - coalesce(b.baseline, 0) AS delay FROM nodes n LEFT JOIN latest l USING (job) LEFT JOIN baseline b USING (job)
