-- Raw point-of-sale table: one row per (entity, payload hash), earliest delivery kept.
WITH batch AS (
    SELECT 'vendas' AS basename, sha256(payload) AS hashid, payload, CAST(extracted_at AS TIMESTAMP) AS timestampextraction,
           fetch_id, CAST(page_no AS INTEGER) AS page_no, CAST(item_no AS INTEGER) AS item_no
    FROM pos_sales
    UNION ALL
    SELECT 'clientes', sha256(payload), payload, CAST(extracted_at AS TIMESTAMP), fetch_id, NULL::INTEGER, NULL::INTEGER
    FROM pos_customers
    UNION ALL
    SELECT entity, sha256(payload), payload, CAST(extracted_at AS TIMESTAMP), fetch_id, NULL::INTEGER, NULL::INTEGER
    FROM pos_catalog
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY basename, hashid
        ORDER BY timestampextraction, fetch_id NULLS FIRST, page_no NULLS FIRST, item_no NULLS FIRST
    ) AS rn
    FROM batch
)
SELECT basename, hashid, payload, timestampextraction, fetch_id, page_no, item_no FROM ranked WHERE rn = 1
