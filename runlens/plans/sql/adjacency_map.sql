-- Sorted distinct parents of every job in each final job's closure.
WITH RECURSIVE edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges),
targets AS (SELECT job FROM nodes WHERE job NOT IN (SELECT parent FROM edges)),
walk AS (
    SELECT job AS target, job, 0 AS depth FROM targets
    UNION
    SELECT w.target, e.parent, w.depth + 1 FROM walk w JOIN edges e ON e.job = w.job
    WHERE w.depth < (SELECT count(*) FROM nodes)
),
closure AS (SELECT target, job, min(depth)::INTEGER AS depth FROM walk GROUP BY target, job),
pl AS (SELECT job, list_sort(list(DISTINCT parent)) AS parents FROM edges GROUP BY job)
SELECT c.target, c.job, coalesce(pl.parents, []::VARCHAR[]) AS parents FROM closure c LEFT JOIN pl USING (job)
