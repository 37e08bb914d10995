"""Sampling, synthetic batch generation and defect injection for audits and pipeline testing."""
