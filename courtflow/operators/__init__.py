"""Ids, merges and name matching as DataFrame operators."""
