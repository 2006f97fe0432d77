"""Claim-line ledger: receivables, collections and charges flagged for review.

Duplicate rows are counted once.
"""
