"""Whole jobs built from the operators: reports, per-export runs, request serving."""
