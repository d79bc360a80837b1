"""Preparation of text corpora for training: cleaning, de-duplication, mixing and encoding.

Every operator takes and returns DataFrames. ``jobs`` holds one ready-made job per operator.
"""
