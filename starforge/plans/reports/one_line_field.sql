-- An exported text as it reads back: on one line, and null if it is a missing-value token.
{{present(regexp_replace($1, '[\r\n]+', ' ', 'g'))}}
