-- Edges of saved adjacency maps that are JSON objects of lists.
WITH ok AS (
    SELECT snapshot_id, root_job, body FROM dependency_snapshots
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND coalesce(list_bool_and(list_transform(json_keys(body::JSON), lambda k: json_type(json_extract(body::JSON, '$."' || k || '"')) = 'ARRAY')), true)
),
entries AS (
    SELECT snapshot_id, root_job, unnest(map_keys(m)) AS job, unnest(map_values(m)) AS parents
    FROM (SELECT snapshot_id, root_job, CAST(body::JSON AS MAP(VARCHAR, VARCHAR[])) AS m FROM ok)
)
SELECT snapshot_id, root_job, job, (u.i - 1)::INTEGER AS pos, u.parent
FROM entries, LATERAL (SELECT unnest(parents) AS parent, generate_subscripts(parents, 1) AS i) u
