WITH RECURSIVE
worded AS (
    SELECT
        row_number() OVER (ORDER BY doc_id, text) AS place,
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
windows AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS length
    FROM worded
),
shingles AS (
    SELECT DISTINCT
        place,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own)
            AS shingle
    FROM windows
    WINDOW own AS (PARTITION BY place ORDER BY start)
    QUALIFY start <= greatest(length - 3, 1)
),
sized AS (
    SELECT place, doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (place)
    GROUP BY ALL
),
common AS (
    SELECT one.place, other.place AS partner, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT common.place, partner
    FROM common
    JOIN sized AS one ON one.place = common.place
    JOIN sized AS other ON other.place = partner
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
),
reachable AS (
    SELECT place, place AS reached FROM sized
    UNION
    SELECT reachable.place, partner FROM reachable JOIN links ON links.place = reached
)
SELECT one.doc_id, one.n_shingles, min(other.doc_id) AS component_id, count(*) AS component_size
FROM reachable
JOIN sized AS one USING (place)
JOIN sized AS other ON other.place = reached
GROUP BY one.place, one.doc_id, one.n_shingles
