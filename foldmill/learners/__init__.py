"""Classifiers with batched training across folds and hyperparameter settings, plus model selection."""
