WITH timed AS ${timed_awards}, complete AS (SELECT * FROM timed WHERE COLUMNS(*) IS NOT NULL)
SELECT 'rows' AS section, 'raw' AS item, count(*) AS n FROM awards
UNION ALL SELECT 'rows', 'complete', count(*) FROM complete
UNION ALL SELECT 'rows', 'duplicated', coalesce(sum(copies), 0)::BIGINT
          FROM (SELECT *, count(*) AS copies FROM complete GROUP BY ALL) WHERE copies > 1
UNION ALL SELECT 'missing', name, value
          FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM timed) ON COLUMNS(*))
UNION ALL SELECT 'year', year::VARCHAR, count(*) FROM complete GROUP BY year
UNION ALL SELECT name, value, count(*)
          FROM (UNPIVOT complete ON category, nominee, artist)
          GROUP BY name, value
          QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) <= 10
