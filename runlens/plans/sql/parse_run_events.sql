-- Event lines of run-history exports.
WITH lines AS (
    SELECT export_id, file_name, unnest(l) AS line, (generate_subscripts(l, 1) - 1)::INTEGER AS line_no
    FROM (SELECT export_id, file_name, string_split(body, chr(10)) AS l FROM run_exports)
),
m AS (SELECT export_id, line_no, regexp_extract(file_name, '^(.*)_(detailed|runs)\.txt$', 1) AS job, trim(line) AS line
      FROM lines WHERE regexp_matches(file_name, '^(.*)_(detailed|runs)\.txt$'))
SELECT export_id, line_no, job, regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 1) AS event,
       CASE WHEN regexp_matches(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$') AND regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4)::INT <= 23 AND regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5)::INT <= 59 AND regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6)::INT <= 59 THEN TRY_CAST(regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) || '-' || lpad(regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3), 2, '0') || ' ' || lpad(regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 4), 2, '0') || ':' || lpad(regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 5), 2, '0') || ':' || lpad(regexp_extract(trim(regexp_extract(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)', 2)), '^(\d{4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$', 6), 2, '0') AS TIMESTAMP) END AS event_time
FROM m WHERE regexp_matches(line, 'Event:\s*(\w+).*?Event Time:\s*([0-9][0-9: -]*)')
