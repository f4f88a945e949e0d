-- The names of the standard columns, as a list.
['name', 'rating', 'genre', 'year', 'released', 'score', 'votes', 'director', 'writer', 'star',
 'country', 'budget', 'gross', 'company', 'runtime']
