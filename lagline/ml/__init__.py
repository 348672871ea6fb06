"""Feature engineering and models.

All models use Spark ML except quantile boosting. Spark ML has no quantile loss, so that model is
trained by iterative Spark jobs that aggregate histograms.
"""
