-- A number without its commas and without its fraction.
try_cast(trunc({{lenient_number(replace($1, ',', ''))}}) AS BIGINT)
