"""crestline: subscription and product analytics for an automation app, built on Spark.

Raw application documents, billing records, task logs and product events go in;
staged and mart tables for shops, workflows, funnels, revenue, attribution and
data quality come out. Every job is a DataFrame plan that Catalyst optimises.
"""

from crestline.settings import Settings

__all__ = ["Settings"]
