"""Reusable DataFrame -> DataFrame operators.

Operators take column names as arguments and know nothing about any one
data set; the jobs in ``opsframe.plans`` bind them to tables.
"""
