-- A measure that is finite and above zero, otherwise null.
CASE WHEN $1 > 0 AND isfinite($1::DOUBLE) THEN $1 END
