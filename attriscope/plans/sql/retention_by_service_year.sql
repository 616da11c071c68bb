-- Share of each company's people who stay for one, two or more service years, as seen in 2025.
stays AS (
    SELECT company_id, joining_date::DATE AS started,
           CASE WHEN status = 'Resigned' THEN coalesce(last_working_day, resignation_date)::DATE END AS ended
    FROM cleaned
    WHERE joining_date IS NOT NULL
      AND (status = 'Active' OR coalesce(last_working_day, resignation_date) >= joining_date)
),
seen AS (
    SELECT company_id, greatest(0, DATE '2025-01-01' - started) AS low, least(DATE '2025-12-31', ended) - started AS high,
           ended <= DATE '2025-12-31' AS gone
    FROM stays WHERE greatest(0, DATE '2025-01-01' - started) <= least(DATE '2025-12-31', ended) - started
),
exits AS (
    SELECT company_id, high AS day, count(*) AS gone_then FROM seen WHERE gone GROUP BY company_id, high
),
steps AS (
    SELECT e.company_id, e.day, e.gone_then, 1 - e.gone_then / count(*)::DOUBLE AS stay
    FROM exits e JOIN seen s ON s.company_id = e.company_id AND e.day BETWEEN s.low AND s.high
    GROUP BY e.company_id, e.day, e.gone_then
),
years AS (
    SELECT company_id, year, count(*) AS observed
    FROM (SELECT company_id, unnest(generate_series(low // 365 + 1, high // 365 + 1)) AS year FROM seen)
    GROUP BY company_id, year
)
SELECT y.company_id, y.year::INT AS service_year, y.observed,
       coalesce(sum(gone_then) FILTER (WHERE day // 365 + 1 = y.year), 0)::BIGINT AS leavers,
       100 * coalesce(product(stay), 1) AS retained_pct
FROM years y LEFT JOIN steps s ON y.company_id = s.company_id AND s.day < 365 * y.year
GROUP BY y.company_id, y.year, y.observed
