"""Statistical models that are fitted per cohort or per run and applied with Spark."""
