SELECT column_name, n, make_timestamp(floor(COLUMNS('_at$'))::BIGINT * 1000000)
FROM (
    SELECT column_name, count(instant) AS n, avg(epoch(instant)::BIGINT) AS mean_at,
           min(epoch(instant)) AS min_at, quantile_cont(epoch(instant), 0.25) AS q1_at,
           quantile_cont(epoch(instant), 0.5) AS median_at,
           quantile_cont(epoch(instant), 0.75) AS q3_at, max(epoch(instant)) AS max_at
    FROM ${timed_awards}
         UNPIVOT INCLUDE NULLS (instant FOR column_name IN (published_at, updated_at))
    GROUP BY column_name
)
