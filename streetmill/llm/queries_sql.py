"""DuckDB equivalents of the corpus queries that SQL can express, without sketches, hashes or indexes."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS content
    FROM split, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.width)) AS word_no
    FROM windows d JOIN windows i USING (content)
    WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word_no) AS hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, min(source) OVER (PARTITION BY text) AS source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split)
), boilerplate AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 10
), rest AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS kept
    FROM lines ANTI JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN d.text IS NOT NULL THEN coalesce(kept, '') END AS text,
    coalesce(length(d.text), 0) - coalesce(length(kept), 0) AS removed_chars
FROM documents d LEFT JOIN rest USING (doc_id)
"""

PAGE_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_WORD_RUNS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS start,
        unnest([array_to_string(words[i + 1 : i + 35], ' ') FOR i IN range(len(words) - 34)]) AS content
    FROM split
), removed AS (
    SELECT doc_id, unnest(range(start, start + 35)) AS word_no
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)
), rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM split)
        ANTI JOIN removed USING (doc_id, word_no)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN rest USING (doc_id)
"""

INFILLING_EXAMPLES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1 : low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1 : high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1 : n], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM split
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
