"""Speculative byte-pair encoding (BPE) with verification, and BPE decoding."""
