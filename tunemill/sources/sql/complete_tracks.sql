-- The track rows with nothing missing. As text, NaN is a marker too.
SELECT * FROM tracks WHERE COLUMNS(*)::VARCHAR NOT IN ${markers}
