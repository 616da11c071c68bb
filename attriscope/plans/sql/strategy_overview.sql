-- Costed backfill plan summary per company.
SELECT s.company_id, count(*) AS positions, round_even(sum(strategy_cost) * 100, 0) / 100 AS total_cost,
       sum(strategy_gap_days - greatest(0, departure_date - (departure_date - (hiring_days + days_earlier)
                                                            + hiring_days)))::BIGINT AS gap_days_removed,
       count(*) FILTER (WHERE greatest(0, departure_date - (departure_date - (hiring_days + days_earlier)
                                                            + hiring_days)) = 0) AS zero_gap_count,
       count(*) FILTER (WHERE (departure_date - (hiring_days + days_earlier)) - DATE '2026-01-01' <= 0)
           AS immediate_count,
       round_even(sum(round_even(priority_score * 1000, 0)) / count(*), 0) / 1000 AS mean_priority_score,
       any_value(s.cash_status) AS cash_status
FROM strategies s GROUP BY s.company_id
