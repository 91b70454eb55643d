"""DuckDB reference SQL defining the expected results of selected corpus queries."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS tokens,
           len(tokens) AS n, [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(tokens[1:low], ''), '') AS prefix,
           coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(tokens[high + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
