"""Operators that prepare text for model training: cleaning, de-duplication, scoring, packing."""
