"""Analyses over the full history for evaluating and improving the scores."""
