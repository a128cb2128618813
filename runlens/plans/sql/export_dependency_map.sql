-- Adjacency map of every job reached from each final definition.
WITH RECURSIVE latest AS (
    SELECT job, body FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY exported_at DESC, def_id DESC) AS rn FROM job_definitions) WHERE rn = 1
),
plist AS (SELECT job, list_filter(list_transform(regexp_extract_all(body, 's\(([^)]+)\)', 1) || regexp_extract_all(body, 'f\(([^)]+)\)', 1), lambda x: trim(x)), lambda x: x <> '') AS parents FROM latest),
links AS (SELECT DISTINCT job AS src, unnest(parents) AS dst FROM plist),
roots AS (SELECT job FROM plist WHERE job NOT IN (SELECT dst FROM links)),
walk AS (
    SELECT job AS root, job FROM roots
    UNION
    SELECT w.root, l.dst FROM walk w JOIN links l ON l.src = w.job
)
SELECT w.root, w.job, coalesce(p.parents, []::VARCHAR[]) AS parents FROM walk w LEFT JOIN plist p USING (job)
