"""Preparing text for language-model training: labelling, deduplication, mixing and packing.

Each module holds one operator as functions of DataFrames; ``jobs`` applies them
to a folder of landed tables.
"""
