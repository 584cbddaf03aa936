"""Encoders, classifiers, calibration and the model registry."""
