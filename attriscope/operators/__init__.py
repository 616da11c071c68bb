"""DataFrame -> DataFrame operators: current records, cleaning, risk rules,
profiling, attrition reports, hiring plans, schedules, backfill strategies,
growth budgets and models."""
