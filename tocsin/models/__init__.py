"""Classifiers, language detectors and encoders that run on the executors."""
