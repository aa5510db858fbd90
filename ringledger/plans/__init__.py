"""Predefined plans: functions that take a SparkSession and data directory and return a DataFrame."""
