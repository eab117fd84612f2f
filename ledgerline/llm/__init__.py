"""Operators that turn raw documents into training data.

Each module holds one operator over DataFrames and a thin job that applies it
to the tables of a folder.
"""
