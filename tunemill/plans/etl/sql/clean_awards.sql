SELECT year, lower(COLUMNS(['title', 'category', 'nominee', 'artist'])), winner
FROM awards
WHERE COLUMNS(*)::VARCHAR NOT IN ${markers}
