"""Fitted models: the segment classifiers and the topic model."""
