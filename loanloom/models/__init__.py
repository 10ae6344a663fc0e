"""Training, tuning, persistence and scoring of loan default models.

Every model that scores raw or processed loans is a ``pyspark.ml.Transformer`` that adds ``default_probability``.
"""
