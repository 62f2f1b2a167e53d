"""Analyses of trade ideas, option volume and company fundamentals."""
