"""Scalar column expressions: name normalization and lenient parsing."""
