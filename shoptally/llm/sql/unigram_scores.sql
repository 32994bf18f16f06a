-- Each document's token counts and unigram score. `held_out_ids` lists those not learned from.
WITH texts AS (
    SELECT
        doc_id,
        doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS text
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
