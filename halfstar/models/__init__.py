"""Rating prediction models and hyperparameter tuning."""
