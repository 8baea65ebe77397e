"""Profiling, issue, scoring, advice and cleaning operators."""
