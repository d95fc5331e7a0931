"""Logical plans of the shop's tables and reports, as functions of DataFrames."""
