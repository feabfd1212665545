"""Churn modelling on Spark ML: features, training, model selection, persistence and scoring.

A customer is labelled as churned after more than 60 days without a transaction. Days since the
last transaction is also a feature, so the standard model has target leakage: its near-perfect
scores do not indicate predictive power. Use ``early_warning`` to predict future churn and
``diagnostics`` to identify the features that leak the label.
"""
