"""Detect and cluster near-duplicate documents using Order MinHash."""
