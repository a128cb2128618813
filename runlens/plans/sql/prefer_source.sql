-- Database rows per slice, extract rows for slices the database lacks.
WITH rows AS (
    SELECT calc_id, CAST(eodDate AS DATE) AS eodDate, phase, secId,
           calls AS num_calls, CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time
    FROM (SELECT DISTINCT calc_id, eodDate, phase, secId, calls, cpuTime FROM calc_statistics)
    WHERE eodDate IS NOT NULL AND phase IS NOT NULL
),
slices AS (SELECT DISTINCT CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase FROM batch_summary),
db AS (SELECT r.* FROM rows r SEMI JOIN slices s ON r.eodDate = s.eodDate AND r.phase = s.phase),
csvrows AS (SELECT NULL::BIGINT AS calc_id, CAST(substr(eodDate, 1, 10) AS DATE) AS eodDate, phase, secId,
                   num_calls, CASE WHEN isnan(cpu_time) THEN NULL ELSE cpu_time END AS cpu_time
            FROM (SELECT DISTINCT * FROM instrument_data)),
csv AS (SELECT c.* FROM csvrows c SEMI JOIN slices s ON c.eodDate = s.eodDate AND c.phase = s.phase
        ANTI JOIN (SELECT DISTINCT eodDate, phase FROM db) d ON c.eodDate = d.eodDate AND c.phase = d.phase),
picked AS (SELECT *, 'db' AS source FROM db UNION ALL SELECT *, 'csv' AS source FROM csv)
SELECT eodDate, phase, secId, num_calls, cpu_time, calc_id, source FROM picked
