-- The number of secrets of each basic kind per document. Spans can't be stated in plain SQL.
WITH matches AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ACDEIKNOPRSTWY', 'acdeiknoprstwy'),
            '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2
        ) AS assigned,
        regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{12,}') AS access,
        regexp_extract_all(coalesce(text, ''), '[0-9a-f]{32,}') AS hex
    FROM documents
)
SELECT
    doc_id,
    len(list_filter(assigned, lambda value: length(value) >= 8)) AS n_assign,
    len(access) AS n_access,
    len(hex) AS n_hex
FROM matches
