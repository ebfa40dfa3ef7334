-- uses: described_lines
WITH RECURSIVE spellings AS (
    SELECT dish_name, count(*) AS line_count,
        trim(regexp_replace(lower(nfc_normalize(dish_name)), '[[:space:]\x{A0}]+', ' ', 'g'), ' ') AS form
    FROM described_lines WHERE dish_id IS NOT NULL GROUP BY dish_name
), cuts AS (
    SELECT DISTINCT form, place, form[:place - 1] || form[place + 1:] AS remainder
    FROM (SELECT form, unnest(range(1, length(form) + 1)) AS place FROM spellings)
), links(one, other) AS (
    SELECT a.form, b.form FROM cuts AS a JOIN cuts AS b USING (place, remainder)
    UNION SELECT form, remainder FROM cuts WHERE remainder IN (SELECT form FROM spellings)
    UNION SELECT remainder, form FROM cuts WHERE remainder IN (SELECT form FROM spellings)
), reach(form, reached) AS (
    SELECT form, form FROM spellings
    UNION
    SELECT form, other FROM reach JOIN links ON one = reached
)
SELECT s.dish_name, s.line_count, first(t.dish_name ORDER BY t.line_count DESC, t.dish_name) AS canonical_name,
    count(*) AS cluster_size
FROM spellings AS s
JOIN reach USING (form)
JOIN spellings AS t ON t.form = reached
GROUP BY s.dish_name, s.line_count
