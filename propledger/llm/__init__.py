"""Preparing text corpora for language-model training: filters, dedup, mixing, encoding.

Every operator takes DataFrames and returns DataFrames; rows are never collected
on the driver beyond bounds the operator states. ``queries`` applies each operator
to a folder of tables.
"""
