"""Whole jobs: each reads named tables from a folder, runs operators and writes results."""
