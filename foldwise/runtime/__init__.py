"""Runtime utilities for all jobs: sessions, size limits, shared storage and Python tasks."""
