"""quarry: data-mining jobs on Spark DataFrames.

Basket analysis (frequent itemsets and association rules), item-item
collaborative filtering, phrase and word counting, part-of-speech tagging,
lexicon-based sentiment scoring for tables and streams, user-defined
map/reduce over tables and dense-to-sparse matrix conversion.

Every operator is a plain function from DataFrames to DataFrames; whole jobs
live in :mod:`quarry.plans` and take ``(spark, data_dir)``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
