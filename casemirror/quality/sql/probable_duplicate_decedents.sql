-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single-byte ones.
WITH decedents AS (
    SELECT c.id, birth_date, death_date, lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name
    FROM cases c JOIN person_names n ON n.id = c.name_id
), pairs AS (
    SELECT a.id AS case_id, b.id AS other_case_id, a.name, b.name AS other_name,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters
    FROM decedents a JOIN decedents b USING (birth_date, death_date)
    WHERE a.id < b.id
), alphabet AS (
    SELECT string_agg(chr(code::INT), '') AS single_bytes FROM range(1, 128) codes(code)
)
SELECT case_id, other_case_id,
       levenshtein(translate(name, letters, single_bytes), translate(other_name, letters, single_bytes))::INT AS edits
FROM pairs, alphabet
WHERE edits <= 2
