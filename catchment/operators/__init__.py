"""Operators: functions that transform DataFrames or fit small models from them."""
