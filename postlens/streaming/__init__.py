"""Structured Streaming jobs over the post feed: decoding, tracking,
tagging, running pair statistics and watermarked mention counts."""
