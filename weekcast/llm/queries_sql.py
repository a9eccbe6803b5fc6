"""DuckDB reference implementations of the corpus queries expressible in SQL. They favour simplicity over speed."""

_LOWERCASE_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NUMBERED_CTE = "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, text, source FROM documents)"

BOILERPLATE_FREE_TEXTS = f"""
WITH {_NUMBERED_CTE},
split AS (SELECT *, string_split(text, chr(10)) AS parts FROM numbered),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)),
boilerplate AS (SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM lines ANTI JOIN boilerplate USING (trimmed) GROUP BY row_no)
SELECT doc_id, coalesce(len(parts), 0) AS n_lines, coalesce(len(parts), 0) - coalesce(n_kept, 0) AS n_removed,
    CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text
FROM split LEFT JOIN kept USING (row_no)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE {_NUMBERED_CTE},
worded AS (SELECT row_no, doc_id, regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM numbered),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]) AS shingles
    FROM worded),
tokens AS MATERIALIZED (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other FROM tokens AS a JOIN tokens AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(row_no, id) AS (SELECT row_no, doc_id FROM sets UNION SELECT other, id FROM reached JOIN links ON row_no = one)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row_no, min(id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

BENCHMARK_CONTAMINATION = f"""
WITH {_NUMBERED_CTE},
worded AS (SELECT row_no, doc_id, {_WORDS_EXPR} AS words FROM numbered),
items AS (
    SELECT *, least(len(words), 10) AS size
    FROM (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS_EXPR} AS words FROM benchmark) WHERE len(words) > 0),
item_windows AS (
    SELECT item, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items)),
phrased AS (
    SELECT row_no, size,
        [array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)] AS phrases
    FROM worded, (SELECT DISTINCT size FROM items)),
runs AS (SELECT row_no, size, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS place FROM phrased),
hit_words AS (
    SELECT row_no, item, unnest(range(place, place + size)) AS word FROM runs JOIN item_windows USING (phrase)),
found AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (row_no)
"""
