"""assaykit: compound-screening analytics on Spark.

Profiles a wide table of measured concentrations and molecular descriptors, cleans it, derives and selects
features, trains and tunes regression and binary classification models, and evaluates them. Every result is a
Spark DataFrame computed by Spark jobs; the driver only ever holds per-column or per-model summaries.

Sub-packages:

- ``sources``: readers for the assay table, scored predictions, uploaded workbooks and lookup tables; report sinks.
- ``functions``: column selectors, exact and approximate quantiles, cross-moments, stable key hashes.
- ``operators``: cleaning, feature derivation, profiling, fitted transformers, models, splits and evaluation.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: the continuously updated model leaderboard.
"""

__version__ = "0.1.0"
