WITH cells AS (SELECT series, value, 10 AS bins FROM ${cohort_cells})
SELECT series AS cohort, * EXCLUDE (series) FROM ${binned_cells}
