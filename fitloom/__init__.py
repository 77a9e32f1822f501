"""fitloom: fit and evaluate regression models on large labeled tables with Spark.

The package reads labeled numeric rows (landed as text or as CSV uploads),
profiles their columns, splits them reproducibly by key, fits logistic
regression (full-batch gradient descent, L-BFGS, AdaGrad) and ridge
regression, scores incoming rows and reports hit rate, RMSE, R squared and
the area under the ROC curve.  Every pass over the data is a Spark job;
the driver only holds model-sized state.

Layout:

* ``functions``  column expressions (numeric coercion, sigmoid, margins)
* ``sources``    readers for landed rows, incoming vectors, CSV uploads
* ``operators``  splits, statistics, objectives, scoring, metrics, verdicts
* ``models``     trainers (gradient descent, AdaGrad, L-BFGS, ridge)
* ``plans``      end-to-end jobs: experiments, reports, run requests
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
