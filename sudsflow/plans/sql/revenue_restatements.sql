-- Sales and revenue of each store and month in every month-end report: each report takes the latest versions stored by then.
WITH firsts AS (
    SELECT payload, extracted_at, fetch_id, page_no, item_no,
           row_number() OVER (PARTITION BY payload ORDER BY extracted_at, fetch_id, page_no, item_no) AS rn
    FROM pos_sales
), versions AS (
    SELECT TRY_CAST(json_extract_string(payload, '$.idVenda') AS BIGINT) AS idvenda,
           TRY_CAST(json_extract_string(payload, '$.idLavanderia') AS INTEGER) AS idlavanderia,
           CAST(date_trunc('month', TRY_CAST(regexp_replace(json_extract_string(payload, '$.data'), 'Z$', '') AS TIMESTAMP) - INTERVAL 3 HOUR) AS DATE) AS sale_month,
           CAST(date_trunc('month', CAST(extracted_at AS TIMESTAMP)) AS DATE) AS stored_month,
           json_extract_string(payload, '$.status') AS status,
           COALESCE(CAST(TRY_CAST(json_extract_string(payload, '$.valor') AS DOUBLE) AS DECIMAL(18, 2)), 0) AS valor,
           extracted_at, fetch_id, page_no, item_no
    FROM firsts WHERE rn = 1
), known AS (
    SELECT * FROM versions WHERE idvenda IS NOT NULL AND idlavanderia IS NOT NULL AND sale_month IS NOT NULL
), months AS (
    SELECT CAST(unnest(generate_series(min(stored_month), max(stored_month), INTERVAL 1 MONTH)) AS DATE) AS report_month FROM known
), reported AS (
    SELECT report_month, known.*, row_number() OVER (
        PARTITION BY report_month, idvenda ORDER BY extracted_at DESC, fetch_id DESC, page_no DESC, item_no DESC
    ) AS rn
    FROM months JOIN known ON stored_month <= report_month
), cells AS (
    SELECT idlavanderia, sale_month, report_month,
           count(*) FILTER (rn = 1 AND status = 'SUCESSO') AS sales,
           CAST(COALESCE(sum(valor) FILTER (rn = 1 AND status = 'SUCESSO'), 0) AS DECIMAL(18, 2)) AS revenue
    FROM reported GROUP BY ALL
)
SELECT *, CAST(revenue - lag(revenue, 1, 0) OVER (PARTITION BY idlavanderia, sale_month ORDER BY report_month) AS DECIMAL(18, 2)) AS change
FROM cells
