"""DuckDB queries for the corpus jobs whose results can be fully expressed in SQL."""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS owner
        FROM pages
    )
    SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
           array_to_string(
               [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', substr(bits, i, 5)::BIT::UTINYINT + 1, 1)
                FOR i IN range(1, 160, 5)], '') AS payload_digest,
           IF(page_id = owner, 'response', 'revisit') AS record_type, nullif(owner, page_id) AS refers_to
    FROM payloads
"""

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_VERDICTS_SQL = f"""
    WITH rules(verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
               ('allow', 'org', '/fr/')
    ), located AS (
        SELECT page_id, IF(instr(url, '://') > 0, url[instr(url, '://') + 3:], '') AS after_scheme,
               split_part(split_part(after_scheme, '?', 1), '#', 1) AS rest,
               {_LOWER_ASCII_SQL.format("split_part(rest, '/', 1)")} AS host, rest[length(host) + 1:] AS path
        FROM pages
    )
    SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
    FROM located u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

_TERMS_SQL = rf"""regexp_extract_all({_LOWER_ASCII_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT_SQL = f"""
    WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 13) AS n FROM benchmark WHERE n > 0),
    windows AS (
        SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
        FROM items
    ), runs AS (
        SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first,
               unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
        FROM docs JOIN (SELECT DISTINCT n FROM items) ON n <= len(words)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
               array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(first, first + n)) AS word FROM runs JOIN windows USING (run))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words)::BIGINT AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

_WORDS_SQL = rf"""regexp_extract_all({_LOWER_ASCII_SQL.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+')"""

SIMILAR_DOCUMENTS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents))
        QUALIFY place < n OR n = 1
    ), sets AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    held AS (FROM shingles JOIN sets USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT l.doc_id, r.other FROM links l JOIN reached r ON r.doc_id = l.other WHERE r.other < l.doc_id
    )
    SELECT doc_id, n AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

DOCUMENT_RANKINGS_SQL = f"""
    WITH docs AS (SELECT row_number() OVER () AS number, doc_id, {_TERMS_SQL} AS words FROM documents WHERE len(words) > 0),
    counts AS (
        SELECT number, doc_id, term, n_docs, m, count(*) AS tf
        FROM (SELECT * EXCLUDE (words), unnest(words) AS term
              FROM (SELECT *, count(*) OVER () AS n_docs,
                           10 + 90 * len(words) * n_docs // (sum(len(words)) OVER ())::BIGINT AS m FROM docs))
        GROUP BY ALL
    ), weighted AS (
        SELECT *, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w
        FROM counts
    ), scores AS (
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM weighted JOIN (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) USING (term)
        GROUP BY item_id, number, doc_id
    )
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
