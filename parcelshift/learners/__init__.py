"""Models for use with the cross-fitting, grid search and backtest operators."""
