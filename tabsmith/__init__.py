"""tabsmith: Spark-native data work for tabular prediction competitions.

Profiles train and test tables, infers the learning task, trains and ranks
MLlib models, computes evaluation metrics, builds and validates prediction
tables, keeps a submission ledger, and extracts scores from stored pages.
Every operator is a plain ``DataFrame -> DataFrame`` function.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
