-- Nodes with distinct parent and child counts.
WITH edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges)
SELECT n.job, (SELECT count(*) FROM edges e WHERE e.job = n.job)::BIGINT AS in_degree, (SELECT count(*) FROM edges e WHERE e.parent = n.job)::BIGINT AS out_degree FROM nodes n
