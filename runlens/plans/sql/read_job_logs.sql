-- Log files named *.txt with the job from the name.
SELECT log_id, replace(file_name, '_logs.txt', '') AS job, NULL::TIMESTAMP AS run_date, body AS log FROM job_logs WHERE suffix(file_name, '.txt')
