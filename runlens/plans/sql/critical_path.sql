-- Heaviest source-to-target chain per final job, by brute-force path enumeration.
WITH RECURSIVE runs AS (SELECT DISTINCT * FROM job_runs),
edges AS (SELECT DISTINCT job, parent FROM job_dependencies),
nodes AS (SELECT job FROM edges UNION SELECT parent FROM edges),
latest AS (SELECT job, first(duration_seconds ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST) FILTER (WHERE duration_seconds IS NOT NULL) AS latest FROM runs GROUP BY job),
baseline AS (SELECT job, avg(duration_seconds) AS baseline FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY start_time DESC, end_time DESC, status ASC NULLS LAST) AS rn FROM runs) WHERE rn <= 10 GROUP BY job),
w AS (SELECT n.job, coalesce(l.latest, b.baseline, 0) AS weight, coalesce(l.latest, 0) AS latest, coalesce(b.baseline, 0) AS baseline
      FROM nodes n LEFT JOIN latest l USING (job) LEFT JOIN baseline b USING (job)),
targets AS (SELECT job AS target FROM nodes WHERE job NOT IN (SELECT parent FROM edges)),
reach AS (
    SELECT parent AS a, job AS b FROM edges
    UNION
    SELECT r.a, e.job FROM reach r JOIN edges e ON e.parent = r.b
),
up AS (SELECT t.target, r.a AS job FROM targets t JOIN reach r ON r.b = t.target UNION SELECT target, target FROM targets),
cyclic AS (SELECT DISTINCT u.target FROM up u JOIN reach r ON r.a = u.job AND r.b = u.job),
paths AS (
    SELECT n.job, [n.job] AS path, w.weight AS total, 0 AS hops FROM nodes n JOIN w USING (job)
    WHERE n.job NOT IN (SELECT job FROM edges)
    UNION ALL
    SELECT e.job, list_append(p.path, e.job), p.total + w.weight, p.hops + 1
    FROM paths p JOIN edges e ON e.parent = p.job JOIN w ON w.job = e.job
    WHERE NOT list_contains(p.path, e.job)
),
best AS (
    SELECT job AS target, path, total, hops::INTEGER AS hops FROM (
        SELECT *, row_number() OVER (PARTITION BY job ORDER BY total DESC, path) AS rn FROM paths WHERE job IN (SELECT target FROM targets)
    ) WHERE rn = 1
),
cp AS (
    SELECT t.target,
           CASE WHEN c.target IS NULL THEN b.path END AS path,
           CASE WHEN c.target IS NULL THEN b.total END AS total,
           CASE WHEN c.target IS NULL THEN b.hops END AS hops,
           c.target IS NOT NULL AS cyclic
    FROM targets t LEFT JOIN best b USING (target) LEFT JOIN cyclic c USING (target)
)
SELECT target, path, total, hops, cyclic FROM cp
