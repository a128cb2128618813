-- Run-history export files with job and kind from the name.
SELECT export_id, regexp_extract(file_name, '^(.*)_(detailed|runs)\.txt$', 1) AS job,
       regexp_extract(file_name, '^(.*)_(detailed|runs)\.txt$', 2) AS kind, exported_at, body AS text
FROM run_exports WHERE regexp_matches(file_name, '^(.*)_(detailed|runs)\.txt$')
