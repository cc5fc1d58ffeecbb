"""tastemap: recipe recommendation and evaluation as Spark DataFrame jobs.

The library cleans catalogue, user and rating tables, matches every user to the
recipes they have the equipment for, ranks those recipes by taste distance,
time-decayed popularity, learned taste profiles or a boosted-tree like model,
and measures the rankings (NDCG, ROC AUC, classification reports).  Every
operator is a function from DataFrames to DataFrames that handles all users in
one distributed plan.
"""

from tastemap.settings import Params, as_of_literal, shared_folder

__all__ = ["Params", "as_of_literal", "shared_folder"]
