SELECT category, count(*) AS n FROM ${timed_awards} WHERE COLUMNS(*) IS NOT NULL GROUP BY category
