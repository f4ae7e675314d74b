"""The five anomaly detectors and the ensemble that combines their scores."""
