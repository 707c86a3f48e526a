"""tabreg: price-model analytics for used-car listings on Spark.

The package cleans and profiles listing tables, splits them reproducibly,
trains and evaluates tree-ensemble price models with MLlib, scores and
explains price requests in batch and as streams, and audits exported model
bundles and training logs.  Every operator is a function from DataFrames to
a DataFrame; nothing row-level is collected to the Spark driver.
"""

from tabreg.session import get_session, checkpoint_dir

__all__ = ["get_session", "checkpoint_dir"]
