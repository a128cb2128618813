-- Descendants of every parentless job with their distance.
WITH RECURSIVE edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges),
starts AS (SELECT job FROM nodes WHERE job NOT IN (SELECT job FROM edges)),
walk AS (
    SELECT job AS start, job, 0 AS depth FROM starts
    UNION
    SELECT w.start, e.job, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.job
    WHERE w.depth < (SELECT count(*) FROM nodes)
)
SELECT start, job, min(depth)::INTEGER AS depth FROM walk GROUP BY start, job
