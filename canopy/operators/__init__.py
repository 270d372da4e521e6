"""Reusable DataFrame operators: metrics, score-log handling, PCA and trees."""
