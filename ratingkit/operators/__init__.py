"""Reusable DataFrame operators: splits, effects, histograms, smoothing, rankings."""
