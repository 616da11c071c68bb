"""attriscope: workforce attrition and hiring analytics on Apache Spark.

The library turns raw HR extracts (employee records delivered in versions, monthly
business and financial series per client company) into attrition risk estimates,
hiring plans, zero-gap replacement schedules, costed backfill strategies and
growth budgets. Every operator is a DataFrame -> DataFrame function built from
Spark SQL expressions, so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
