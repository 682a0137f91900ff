"""Attrition risk modelling with Spark ML: features, splits, training, evaluation and explanation."""
