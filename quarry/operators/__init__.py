"""Operators: functions from DataFrames to DataFrames.

* ``interactions``: distinct pairs, popularity and activity pruning (one pass or to a fixpoint), rating cleaning
* ``itemsets``: level-wise frequent itemsets (set and bag mode), candidates, rule metrics and filters
* ``recommend``: item statistics, centred cosine similarity, top-k neighbours, predictions
* ``text``: phrase extraction and counts, term frequencies, word counts, distinct-token estimate
* ``lexicons``: the four sentiment lexicons, term polarity and stop words from raw lines
* ``sentiment``: post filters, tokens, lexicon sums, votes, place labels, scored records
* ``tagging``: table-driven and pluggable part-of-speech tagging, tagged-line counts
* ``custom``: user map and reduce functions over records
* ``matrix``: dense rows to sparse cells
"""
