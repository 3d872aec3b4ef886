"""Remove passages that occur more than once in a corpus, using a distributed suffix array."""
