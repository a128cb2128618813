-- Per job of the stored graph: sorted parents and the job: parents line.
WITH edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges),
pl AS (SELECT job, list_sort(list(parent)) AS parents FROM edges GROUP BY job)
SELECT n.job, coalesce(pl.parents, []::VARCHAR[]) AS parents,
       n.job || ':' || coalesce(array_to_string(list_transform(pl.parents, lambda p: ' ' || p), ''), '') AS map_line
FROM nodes n LEFT JOIN pl USING (job)
