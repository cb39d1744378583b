-- uses: silver_sales_latest
WITH s AS (SELECT *, CAST(date_trunc('month', data) AS DATE) AS month FROM silver_sales_latest),
codes AS (
    SELECT idlavanderia, month, coderro, count(*) AS n FROM s
    WHERE status = 'FALHA' AND coderro IS NOT NULL AND coderro <> ''
    GROUP BY 1, 2, 3
),
top AS (
    SELECT idlavanderia, month, coderro AS top_error,
           row_number() OVER (PARTITION BY idlavanderia, month ORDER BY n DESC, coderro) AS rn
    FROM codes
)
SELECT a.idlavanderia, a.month, a.attempts, a.failures, a.failures / a.attempts AS failure_rate, t.top_error
FROM (SELECT idlavanderia, month, count(*) AS attempts, count(*) FILTER (WHERE status = 'FALHA') AS failures
      FROM s GROUP BY 1, 2) a
LEFT JOIN top t ON a.idlavanderia IS NOT DISTINCT FROM t.idlavanderia AND a.month IS NOT DISTINCT FROM t.month AND t.rn = 1
