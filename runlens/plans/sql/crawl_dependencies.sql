-- Condition-line crawl from each final definition, one row per parent position.
WITH RECURSIVE latest AS (
    SELECT job, body FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY exported_at DESC, def_id DESC) AS rn FROM job_definitions) WHERE rn = 1
),
plist AS (SELECT job, CASE WHEN starts_with(trim(body), 'ERROR:') THEN []::VARCHAR[] ELSE list_filter(list_transform(regexp_extract_all(array_to_string(list_filter(string_split(body, chr(10)), lambda l: contains(lower(l), 'condition:')), chr(10)), 's\(([^)]+)\)', 1) || regexp_extract_all(array_to_string(list_filter(string_split(body, chr(10)), lambda l: contains(lower(l), 'condition:')), chr(10)), 'f\(([^)]+)\)', 1), lambda x: trim(x)), lambda x: x <> '') END AS parents FROM latest),
links AS (SELECT DISTINCT job AS src, unnest(parents) AS dst FROM plist),
roots AS (SELECT job FROM plist WHERE job NOT IN (SELECT dst FROM links)),
walk AS (
    SELECT job AS root, job FROM roots
    UNION
    SELECT w.root, l.dst FROM walk w JOIN links l ON l.src = w.job
),
visited AS (SELECT w.root, w.job, coalesce(p.parents, []::VARCHAR[]) AS parents FROM walk w LEFT JOIN plist p USING (job))
SELECT root, job, NULL::INTEGER AS pos, NULL::VARCHAR AS parent FROM visited WHERE len(parents) = 0
UNION ALL
SELECT root, job, (u.i - 1)::INTEGER AS pos, u.parent FROM visited, LATERAL (SELECT unnest(parents) AS parent, generate_subscripts(parents, 1) AS i) u
