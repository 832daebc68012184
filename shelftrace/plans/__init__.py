"""Transformations that build warehouse report DataFrames from input tables without publishing them."""
