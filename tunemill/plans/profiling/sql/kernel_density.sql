WITH cells AS (
    SELECT unnest([series, 'all']) AS cohort, value FROM ${cohort_cells}
), points AS (
    SELECT cohort, min(value) AS lo, max(value) AS hi,
           stddev_samp(value) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS point_no
    FROM cells
    GROUP BY cohort
    HAVING lo < hi
), curves AS (
    SELECT cohort, point_no, x,
           sum((hi - lo) / 10 * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM points) JOIN cells USING (cohort)
    GROUP BY ALL
)
SELECT * REPLACE (if(height < 1e-12, 0, height) AS height) FROM curves
