-- Histograms of a surrounding "cells", whose rows also give the number of bins.
WITH ranges AS (
    SELECT series, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY series, bins
)
SELECT bin.series, bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / bin.bins AS bin_start,
       lo + bin_no * (hi - lo) / bin.bins AS bin_end, count(value) AS n
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin_no FROM ranges) AS bin
LEFT JOIN cells ON cells.series = bin.series
               AND least(floor((bin.bins * (value - lo)) / (hi - lo)) + 1, bin.bins) = bin_no
GROUP BY ALL
