"""Ingestion of delivered CSV files: inspecting, conforming, validating and loading them."""
