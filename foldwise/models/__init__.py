"""Classifiers. Each is a pipeline stage that reads a feature array and adds a predicted label."""
