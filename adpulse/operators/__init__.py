"""The analyses: each function takes input DataFrames and returns a DataFrame.

Operators never collect, cache, print or create sessions, so a caller can
compose them into one plan and let Catalyst prune, push down and share work.
"""
