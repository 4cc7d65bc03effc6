-- The rows of a surrounding "cells" with their quartiles, fences and outlying side.
SELECT *, CASE WHEN lower_fence - value > 1e-9 THEN 'low'
               WHEN value - upper_fence > 1e-9 THEN 'high' END AS side
FROM cells JOIN (
    SELECT series, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cells
    GROUP BY series
) USING (series)
