"""Concentration, distribution and ownership analyses that supplement the reports."""
