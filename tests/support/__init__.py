"""Test helpers for building inputs and computing expected results without Spark."""
