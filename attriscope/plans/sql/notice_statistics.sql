-- Served notice days of leavers per notice type and overall.
SELECT CASE WHEN GROUPING(notice_period_type) = 1 THEN 'ALL' ELSE notice_period_type END AS notice_type,
       count(*) AS count, round_even(avg(lead_time) * 10, 0) / 10 AS mean,
       round_even(median(lead_time) * 10, 0) / 10 AS median,
       round_even(stddev_samp(lead_time) * 10, 0) / 10 AS stddev,
       min(lead_time)::INTEGER AS min, max(lead_time)::INTEGER AS max
FROM scored WHERE status = 'Resigned' AND lead_time IS NOT NULL
GROUP BY ROLLUP (notice_period_type)
