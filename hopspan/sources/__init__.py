"""Readers and writers for edge lists, search states, histograms and stored tables."""
