"""Audits that explain screening results and monitor input data quality."""
