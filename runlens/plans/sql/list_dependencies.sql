-- All stored edges.
SELECT job, parent FROM job_dependencies
