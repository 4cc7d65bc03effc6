SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ${markers} THEN COLUMNS(*) END FROM awards
