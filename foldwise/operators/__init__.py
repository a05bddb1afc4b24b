"""Dataset-agnostic table operators and pipeline stages, parameterized by column name."""
