-- Names that never appear as a job.
WITH edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges)
SELECT job FROM nodes WHERE job NOT IN (SELECT job FROM edges)
