-- Parents named on condition lines of each definition body.
SELECT def_id, job, (u.pos - 1)::INTEGER AS pos, u.parent FROM (SELECT def_id, job, list_filter(list_transform(regexp_extract_all(array_to_string(list_filter(string_split(body, chr(10)), lambda l: contains(lower(l), 'condition:')), chr(10)), 's\(([^)]+)\)', 1) || regexp_extract_all(array_to_string(list_filter(string_split(body, chr(10)), lambda l: contains(lower(l), 'condition:')), chr(10)), 'f\(([^)]+)\)', 1), lambda x: trim(x)), lambda x: x <> '') AS ps FROM job_definitions), LATERAL (SELECT unnest(ps) AS parent, generate_subscripts(ps, 1) AS pos) u
