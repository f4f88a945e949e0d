-- A finite number inside any white space.
list_transform([{{stripped($1)}}], lambda bare: {{decimal_number(bare)}})[1]
