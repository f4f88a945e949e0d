-- The day that a release label names in one of the five formats.
list_transform(
    [regexp_replace($1, '[\pZ\t-\r\x1c-\x1f\x{85}]+', ' ', 'g')],
    lambda text: CASE
        WHEN contains(text, '0000') THEN NULL
        WHEN regexp_full_match(text, '[A-Za-z]+ \d\d?, \d{4}')
            THEN try_strptime(text, ['%B %d, %Y', '%b %d, %Y'])
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
    END
)[1]::DATE
