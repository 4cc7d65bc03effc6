-- levenshtein counts bytes here, so it only narrows the pairs; slices, in code points, decide.
WITH keys AS (SELECT source, name_key, count(*) AS n FROM ${name_keys} GROUP BY ALL),
     listed AS (SELECT name_key AS t, n AS track_rows FROM keys WHERE source = 'track'),
     unmatched AS (
         SELECT name_key AS a, n AS award_rows, unnest([-1, 0, 1]) AS growth
         FROM keys ANTI JOIN listed ON t = name_key
         WHERE source = 'award_artist')
SELECT a AS award_key, t AS track_key, award_rows, track_rows
FROM unmatched JOIN listed ON length(t) = length(a) + growth
WHERE CASE WHEN levenshtein(a, t) <= 4 THEN list_bool_or([
    left(a, i) = left(t, i)
    AND substr(a, i + 1 + (growth <= 0)::INT) = substr(t, i + 1 + (growth >= 0)::INT)
    FOR i IN range(length(a) + 1)]) END
