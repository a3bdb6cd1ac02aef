"""Tests for the parcelreach library."""
