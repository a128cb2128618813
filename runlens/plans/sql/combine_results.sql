-- Bag union of all database rows and all extract rows.
SELECT calc_id, CAST(eodDate AS DATE) AS eodDate, phase, secId, calls AS num_calls,
       CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time FROM calc_statistics
UNION ALL
SELECT NULL::BIGINT, CAST(substr(eodDate, 1, 10) AS DATE), phase, secId, num_calls,
       CASE WHEN isnan(cpu_time) THEN NULL ELSE cpu_time END FROM instrument_data
