"""Star-schema loading and reporting for a video-rental store, on Spark.

Raw exports land as bronze tables, are conformed to silver (ASCII-folded
text, English names), and are denormalized into a star of two dimensions and
one fact.  Reports and data-quality checks run over the same tables.  Every
step is a DataFrame transformation, so Spark plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
