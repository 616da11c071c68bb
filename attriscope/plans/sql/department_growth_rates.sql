-- Department hiring growth rates from twelve-row company revenue growth.
SELECT company_id, department, active_headcount, revenue_growth, growth_factor, growth_rate, high_growth FROM rates
