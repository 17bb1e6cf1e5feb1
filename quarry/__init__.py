"""quarry: Spark jobs for logon anomaly hunting, labelled-message classification,
incident retrieval and a water-sensor stream.

Every job is a function from DataFrames to a DataFrame (or a streaming query),
built from Spark SQL expressions so that Catalyst can prune, push down and
pipeline the work.  Python runs inside tasks only where Spark has no operator:
isolation-forest tree growth and scoring, blocked cosine top-k, and the
caller-supplied text generator.
"""

__all__ = ["session"]
