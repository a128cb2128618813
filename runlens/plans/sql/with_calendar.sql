-- Business date and weekday of each distinct measurement.
SELECT DISTINCT calc_id, CAST(eodDate AS DATE) AS date, dayname(CAST(eodDate AS DATE)) AS day_of_week FROM calc_statistics
