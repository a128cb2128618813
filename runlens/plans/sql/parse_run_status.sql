-- Runs written one per line, with their status.
WITH lines AS (
    SELECT export_id, file_name, unnest(l) AS line, (generate_subscripts(l, 1) - 1)::INTEGER AS line_no
    FROM (SELECT export_id, file_name, string_split(body, chr(10)) AS l FROM run_exports)
),
m AS (SELECT export_id, line_no, trim(regexp_extract(line, '(?i)start time:([0-9: -]*).*?end time:([0-9: -]*).*?exit status:\s*(\w+)', 1)) AS s, trim(regexp_extract(line, '(?i)start time:([0-9: -]*).*?end time:([0-9: -]*).*?exit status:\s*(\w+)', 2)) AS e,
             regexp_extract(line, '(?i)start time:([0-9: -]*).*?end time:([0-9: -]*).*?exit status:\s*(\w+)', 3) AS status FROM lines WHERE regexp_matches(line, '(?i)start time:([0-9: -]*).*?end time:([0-9: -]*).*?exit status:\s*(\w+)')),
p AS (SELECT export_id, line_no, CASE WHEN regexp_matches(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$') AND regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4)::INT <= 23 AND regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5)::INT <= 59 AND regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6)::INT <= 59 THEN TRY_CAST(regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) || '-' || lpad(regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3), 2, '0') || ' ' || lpad(regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4), 2, '0') || ':' || lpad(regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5), 2, '0') || ':' || lpad(regexp_extract(s, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6), 2, '0') AS TIMESTAMP) END AS start_time, CASE WHEN regexp_matches(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$') AND regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4)::INT <= 23 AND regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5)::INT <= 59 AND regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6)::INT <= 59 THEN TRY_CAST(regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) || '-' || lpad(regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3), 2, '0') || ' ' || lpad(regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4), 2, '0') || ':' || lpad(regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5), 2, '0') || ':' || lpad(regexp_extract(e, '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6), 2, '0') AS TIMESTAMP) END AS end_time, status FROM m)
SELECT * FROM p WHERE start_time IS NOT NULL AND end_time IS NOT NULL
