"""DuckDB reference SQL for some corpus queries. It enumerates all n-grams and pairs, so use it on small data only."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
        FROM words WHERE len(w) > 0
    ),
    sizes AS MATERIALIZED (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    common AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS c FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * c >= 90 * (x.n + y.n - c)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_REPORT = f"""
    WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS w FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS w, least(len(w), 10) AS n FROM benchmark WHERE n > 0),
    windows AS (
        SELECT item, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run FROM items
    ),
    runs AS (
        SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS first,
               unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items)) AS n FROM docs)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
        FROM (SELECT doc_id, item, unnest(range(first, first + n)) AS place FROM runs JOIN windows USING (run))
        GROUP BY ALL
    )
    SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""
