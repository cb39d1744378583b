-- uses: ingest_pos_feed
WITH v AS (
    SELECT TRY_CAST(json_extract_string(payload, '$.idLavanderia') AS INTEGER) AS idlavanderia,
           TRY_CAST(regexp_replace(json_extract_string(payload, '$.data'), 'Z$', '') AS TIMESTAMP) AS utc,
           timestampextraction
    FROM ingest_pos_feed WHERE basename = 'vendas'
)
SELECT idlavanderia, CAST(date_trunc('month', utc - INTERVAL 3 HOUR) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(timestampextraction) - epoch_us(utc) > 48 * 3600000000) AS late_records,
       max((epoch_us(timestampextraction) - epoch_us(utc)) / 3600000000.0) AS max_lag_hours
FROM v GROUP BY 1, 2
