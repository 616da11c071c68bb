-- Counts and shares of status, notice type and cleaned department, largest first.
long AS (
    SELECT 'status' AS column_name, status AS value FROM scored
    UNION ALL SELECT 'notice_period_type', notice_period_type FROM scored
    UNION ALL SELECT 'department', department FROM scored
),
counts AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL)
SELECT column_name, value, count,
       count::DOUBLE / sum(count) OVER (PARTITION BY column_name) * 100 AS share_pct,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST)::INTEGER
           AS rank
FROM counts
