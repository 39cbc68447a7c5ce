"""Reusable DataFrame operators: each takes DataFrames and column names and
returns a lazy DataFrame, so plans compose and Catalyst sees all of them."""
