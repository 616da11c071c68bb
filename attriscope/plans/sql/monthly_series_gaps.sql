-- Repeated, missing and malformed months per series and company.
rows_all AS (
    SELECT 'business' AS series, company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') AS m FROM business_monthly
    UNION ALL
    SELECT 'financial', company_id, regexp_replace(month, '^\s+|\s+$', '', 'g') FROM financial_monthly
),
tagged AS (
    SELECT *, regexp_full_match(m, '\d{4}-\d{2}') AND try_strptime(m || '-01', '%Y-%m-%d') IS NOT NULL AS valid
    FROM rows_all
),
per_month AS (SELECT series, company_id, m, valid, count(*) AS n FROM tagged GROUP BY ALL),
agg AS (
    SELECT series, company_id, sum(n)::BIGINT AS rows, min(m) AS first_month, max(m) AS last_month,
           count(*) AS distinct_months, count(*) FILTER (WHERE n > 1) AS repeated_months,
           coalesce(sum(n) FILTER (WHERE NOT valid), 0)::BIGINT AS bad_months,
           count(*) FILTER (WHERE valid) AS valid_distinct
    FROM per_month GROUP BY series, company_id
)
SELECT series, company_id, rows, first_month, last_month, distinct_months, repeated_months,
       coalesce(greatest(0, date_diff('month', try_strptime(first_month || '-01', '%Y-%m-%d'),
                                      try_strptime(last_month || '-01', '%Y-%m-%d')) + 1 - valid_distinct), 0)::BIGINT
           AS missing_months,
       bad_months
FROM agg
