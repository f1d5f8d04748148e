"""Readers for the jobs' inputs: typed tables, landed CSV files and line checks."""
