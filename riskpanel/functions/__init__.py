"""Column expressions: code decoding, labels, safe arithmetic and flags."""
