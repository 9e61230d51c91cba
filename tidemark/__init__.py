"""tidemark: a Spark-native mart for dated economic series.

Raw API answers are flattened into a raw long table, typed into a clean long table,
pivoted into one wide row per date and checked for alerts. Every step is a DataFrame
function, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
