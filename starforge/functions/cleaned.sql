-- Stripped text, or null when nothing or only "nan" is left.
CASE WHEN lower({{stripped($1)}}) NOT IN ('', 'nan') THEN {{stripped($1)}} END
