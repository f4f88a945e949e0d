-- A CSV field, or null when it is a missing-value token.
CASE WHEN $1 NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A')
     THEN $1 END
