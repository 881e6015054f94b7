"""Default settings shared across jobs."""

# Sentiment classes. No class ID is predefined as positive; the emoticon cross-tabulation infers which one is.
CLASSES = (0, 1, 2)
CLUSTER_COUNT = 3

# Feature hashing bucket counts: small for clustering and cross-corpus evaluation, large for sentiment classifiers.
SMALL_HASH_WIDTH = 2_000
LARGE_HASH_WIDTH = 10_000

SEED = 11
MAX_ITERATIONS = 100

# Default maximum number of JSON Lines files per output folder.
MAX_JSON_FILES = 2
