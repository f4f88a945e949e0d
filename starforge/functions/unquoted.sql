-- The fields of a list without their enclosing quotes.
list_transform($1, lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
