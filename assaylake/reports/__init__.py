"""Operational reports on rejected records, data arrival, integrity and dimensions."""
