"""Filter low-quality text using exact text statistics and a calibrated n-gram classifier."""
