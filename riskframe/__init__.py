"""riskframe: credit-risk scorecard analytics on Spark DataFrames.

The package turns applicant and credit-bureau tables into a clean modelling
table, profiles it, ranks features by chi-square and information value,
encodes them as weight of evidence, fits logistic, tree and forest models,
evaluates model runs and turns default probabilities into scores, decisions
and expected loss.  Every step is a function from DataFrames to DataFrames
so that Spark plans, partitions and shuffles the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
