"""Models trained on historical warehouse data. Each job saves its model and evaluation metrics."""
