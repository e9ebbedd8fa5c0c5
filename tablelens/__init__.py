"""tablelens: profile, clean and audit tables at scale on Spark.

Every operator takes a DataFrame and returns a DataFrame, so the same code
profiles a 60-row sample and a multi-terabyte feed. See README.md.
"""

__version__ = "0.1.0"
