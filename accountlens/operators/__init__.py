"""Operators: functions from DataFrames to DataFrames, one family per module."""
