"""Operators that prepare training text: filtering, de-duplication, encoding, packing."""
