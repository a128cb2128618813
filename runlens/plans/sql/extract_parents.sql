-- Parents named anywhere in each definition body.
SELECT def_id, job, (u.pos - 1)::INTEGER AS pos, u.parent FROM (SELECT def_id, job, list_filter(list_transform(regexp_extract_all(body, 's\(([^)]+)\)', 1) || regexp_extract_all(body, 'f\(([^)]+)\)', 1), lambda x: trim(x)), lambda x: x <> '') AS ps FROM job_definitions), LATERAL (SELECT unnest(ps) AS parent, generate_subscripts(ps, 1) AS pos) u
