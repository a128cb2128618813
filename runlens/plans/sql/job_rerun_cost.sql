-- Failed runs, runs that directly follow a failed one of the night, and seconds lost per job.
WITH runs AS (SELECT DISTINCT * FROM job_runs),
tagged AS (
    SELECT *, coalesce(status IN ('FAILURE', 'TERMINATED'), false) AS failed FROM runs
),
marked AS (
    SELECT *, coalesce(lag(failed) OVER (PARTITION BY job, CAST(start_time - INTERVAL 12 HOURS AS DATE)
                       ORDER BY start_time, end_time, duration_seconds NULLS FIRST, status NULLS FIRST), false) AS rerun
    FROM tagged
)
SELECT job, count(*)::BIGINT AS runs, count(*) FILTER (WHERE failed)::BIGINT AS failed_runs,
       count(*) FILTER (WHERE rerun)::BIGINT AS reruns,
       coalesce(sum(duration_seconds) FILTER (WHERE failed), 0) AS failed_seconds,
       coalesce(sum(duration_seconds), 0) AS total_seconds,
       CASE WHEN coalesce(sum(duration_seconds), 0) <> 0
            THEN coalesce(sum(duration_seconds) FILTER (WHERE failed), 0) / sum(duration_seconds) END AS failed_share
FROM marked GROUP BY job
