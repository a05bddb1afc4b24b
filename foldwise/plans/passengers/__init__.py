"""Queries and jobs for passenger survival prediction."""
