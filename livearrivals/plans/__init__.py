"""Whole jobs composed from the operators: store, purge, board, tick replays."""
