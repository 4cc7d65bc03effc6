-- The texts that stand for a missing value.
'', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
