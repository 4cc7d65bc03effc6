WITH cells AS (
    SELECT series, value FROM ${measure_cells}
    UNION ALL SELECT 'award_year', year FROM awards
    UNION ALL SELECT 'popularity_repeated',
                     CASE WHEN count(track_id) OVER (PARTITION BY track_id) > 1 THEN popularity END
              FROM ${nulled_tracks}
)
SELECT series, count(value) AS n, least(min(value) FILTER (side IS NULL), q1) AS lower_whisker,
       q1, median, q3, greatest(max(value) FILTER (side IS NULL), q3) AS upper_whisker,
       count(side) AS outlier_count
FROM ${fenced_cells}
GROUP BY series, q1, median, q3
