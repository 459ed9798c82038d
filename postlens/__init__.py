"""postlens: social-post analytics on Spark DataFrames.

Batch jobs tokenize posts, find collocations (word pairs that recur at a
steady distance), tag posts with the strongest ones and build highlight
tables.  Streaming jobs decode a post feed, filter it by tracked keywords
and count mentions in watermarked event-time windows.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and fuse them.
"""

__version__ = "0.1.0"
