-- uses: ingest_pos_feed
WITH v AS (
    SELECT TRY_CAST(json_extract_string(payload, '$.idVenda') AS BIGINT) AS idvenda,
           json_extract_string(payload, '$.status') AS status, timestampextraction, fetch_id, page_no, item_no
    FROM ingest_pos_feed WHERE basename = 'vendas'
)
SELECT idvenda, CAST(count(*) AS INTEGER) AS versions,
       arg_min(status, (timestampextraction, fetch_id, page_no, item_no)) AS first_status,
       arg_max(status, (timestampextraction, fetch_id, page_no, item_no)) AS last_status,
       min(timestampextraction) AS first_seen, max(timestampextraction) AS last_seen
FROM v GROUP BY 1 HAVING count(*) > 1
