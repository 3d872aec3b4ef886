"""Persisted plays and scores, updated incrementally by loads, deliveries and corrections."""
