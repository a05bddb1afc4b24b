"""Finding and redacting personal data, with native expressions only."""
