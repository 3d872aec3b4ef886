"""Deobfuscate documents and score them for toxicity."""
