"""Queries and jobs for classifying scanned handwritten digits."""
