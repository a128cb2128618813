-- Fitted CPU and sigma bands for rows of fitted slices.
WITH rows AS (
    SELECT calc_id, CAST(eodDate AS DATE) AS eodDate, phase, secId,
           calls AS num_calls, CASE WHEN isnan(cpuTime) THEN NULL ELSE cpuTime END AS cpu_time
    FROM (SELECT DISTINCT calc_id, eodDate, phase, secId, calls, cpuTime FROM calc_statistics)
    WHERE eodDate IS NOT NULL AND phase IS NOT NULL
),
c AS (SELECT * FROM rows WHERE num_calls IS NOT NULL AND cpu_time IS NOT NULL),
f AS (
    SELECT eodDate, phase, count(*) AS m,
           CASE WHEN var_pop(num_calls) > 0 THEN regr_slope(cpu_time, num_calls) ELSE 0 END AS slope,
           CASE WHEN var_pop(num_calls) > 0 THEN regr_intercept(cpu_time, num_calls) ELSE avg(cpu_time) END AS intercept
    FROM c GROUP BY eodDate, phase HAVING count(*) >= 2
),
s AS (
    SELECT f.*, stddev_samp(c.cpu_time - (f.intercept + f.slope * c.num_calls)) AS sigma
    FROM f JOIN c USING (eodDate, phase) GROUP BY f.eodDate, f.phase, f.m, f.slope, f.intercept
),
b AS (SELECT r.calc_id, r.num_calls, r.cpu_time, s.intercept + s.slope * r.num_calls AS fitted, s.sigma
      FROM rows r JOIN s USING (eodDate, phase))
SELECT calc_id, num_calls, cpu_time, fitted, fitted - 2 * sigma AS lo2, fitted + 2 * sigma AS hi2,
       fitted - 3 * sigma AS lo3, fitted + 3 * sigma AS hi3 FROM b
