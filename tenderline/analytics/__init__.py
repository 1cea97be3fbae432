"""Workflow, forecast and data quality reports."""
