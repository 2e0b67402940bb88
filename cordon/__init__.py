"""cordon: Spark jobs that measure how a road toll changed trips in a city.

Raw trip files are cleaned into an additive hourly summary, and every study
(before/after comparisons, difference-in-differences, event studies, boosted-tree
counterfactuals, zone clustering, demand attributions and dashboard extracts)
runs as DataFrame operators over that summary.
"""

__version__ = "0.1.0"
