"""Rating analytics on Spark.

Reads user-item rating logs and their item catalog, validates and splits them,
profiles them and fits regularized additive-effects models (item, user, day and
genre effects) tuned by grid search and scored by RMSE. Every job is a Spark
DataFrame plan; see ``ratingkit.plans`` for the jobs and ``ratingkit.operators``
for the reusable building blocks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
