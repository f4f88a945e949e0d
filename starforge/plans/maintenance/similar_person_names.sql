-- Two names are at most one edit apart when they agree before and after one character or gap.
WITH people AS (
    SELECT *, lower(person_name) AS name, unnest(range(length(person_name) + 1)) AS n_before
    FROM dim_person
    WHERE person_name <> 'not mentioned'
), holes AS (
    SELECT person_id, person_name, name, name[:n_before] AS before,
           unnest([name[n_before + 1:], name[n_before + 2:]]) AS after
    FROM people
)
SELECT DISTINCT one.person_id, other.person_id AS other_id, one.person_name,
       other.person_name AS other_name, (one.name <> other.name)::INT AS distance
FROM holes AS one JOIN holes AS other USING (before, after)
WHERE one.person_id < other.person_id
