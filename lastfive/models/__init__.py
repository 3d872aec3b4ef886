"""Ratings, statistical estimates and ML models that complement the manually set clutch weights."""
