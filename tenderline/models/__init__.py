"""Predictive models trained on historical purchase outcomes."""
