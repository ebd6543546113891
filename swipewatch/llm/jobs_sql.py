"""DuckDB reference queries for the jobs expressible in SQL, written for clarity. Tests compare the jobs with them."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT is_item, id, serial, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS serial FROM texts)
), runs AS (
    SELECT is_item, id, place, size, ahead[:size] AS run
    FROM (
        SELECT *,
            list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM places)
    JOIN sizes ON len(ahead) >= size
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.size)) AS hit
    FROM runs found JOIN runs item ON found.run = item.run AND item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words"""

LINES_DEDUPLICATED = r"""
WITH lines AS (
    SELECT doc_id, line, place, regexp_replace(line, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), windows AS (
    SELECT doc_id, place, lead(place, 1) OVER down - place AS middle, lead(place, 2) OVER down - place AS reach,
        [content, lead(content, 1) OVER down, lead(content, 2) OVER down] AS run
    FROM lines WHERE content <> '' WINDOW down AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM windows WHERE reach IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, middle, reach ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + reach + 1)) AS place, true AS gone FROM later
)
SELECT doc_id,
    if(count(place) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''), NULL) AS text,
    count(place)::INT AS n_lines, count(gone)::INT AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id % 50 = 0 AND other.vec_id <> asking.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""
