-- A name without its case, accents and extra white space.
trim(regexp_replace(lower(strip_accents($1)), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ')
