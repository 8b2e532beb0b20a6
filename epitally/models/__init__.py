"""Statistical models and estimators. Like the analyses, each takes DataFrames and returns a DataFrame."""
