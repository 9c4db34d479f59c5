"""aidlens: grant-funding analytics on Spark.

Tags grants with the Sustainable Development Goals they support, cleans and
enriches the delivered transaction table, computes the Funding Adequacy
Index per country, sector and year, and serves the dashboard's roll-ups and
data-quality reports.  Everything is a DataFrame transformation.
"""
