"""Statistical models. Spark aggregates the fact tables; only fixed-size parameters are collected."""
