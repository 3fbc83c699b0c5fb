"""budgetscope: household consumption and poverty analytics on Spark.

The library turns household expenditure records into welfare measures: it
classifies purchases into consumption groups, builds a raw and a refined
basket, deflates household spending, trims outliers by the median absolute
deviation of log spending, sets a relative poverty line and reports budget
shares, headcount sensitivity, spending distributions and what poor
households buy.  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.
"""

from budgetscope.config import AnalysisConfig

__all__ = ["AnalysisConfig"]
