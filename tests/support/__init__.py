"""Synthetic test inputs and simple, unoptimized reference implementations."""
