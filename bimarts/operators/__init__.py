"""Mart and report operators: pure ``DataFrame -> DataFrame`` functions over the raw tables."""
