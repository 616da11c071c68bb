-- Positions per backfill strategy and their share of the company's positions.
SELECT company_id, selected_strategy, count(*) AS positions,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY company_id) * 100 AS share_pct
FROM strategies GROUP BY company_id, selected_strategy
