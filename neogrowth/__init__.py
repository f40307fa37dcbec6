"""Spark jobs for longitudinal growth data of preterm infants.

Stage 1 (normalise) turns nested patient documents, code documents and feeding
sheets into a measurement table, a patient table and an enriched patient table,
with an audit of every dropped row.  Stage 2 (annotate) validates those tables,
flags growth restriction at birth and at programme admission, resamples every
patient to a gap-free weekly series and places each weekly point in a growth
band of the Fenton or WHO reference curves.

Everything is expressed as DataFrame operations so that Catalyst plans it and
the work is spread over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
