"""Skew-tolerant ``DataFrame`` operators that stay distributed in the presence of hot keys."""
