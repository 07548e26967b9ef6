"""tellerflow: a Spark-native retail-bank warehouse.

Dated CSV drops land in an append-only raw layer with lineage, are staged by
business key into a staging layer, and feed report tables, analytical
queries, dashboard datasets and data-quality checks.  Everything runs as
DataFrame / Spark SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
