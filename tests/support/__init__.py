"""Synthetic test data and slow but simple reference implementations of the jobs."""
