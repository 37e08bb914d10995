"""Readers and writers for raw tables, manifests, CSV, the data lake layers and keyed tables."""
