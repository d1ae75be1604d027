"""Default settings shared by all jobs."""

# Index: name, embedding dimension and similarity metric.
INDEX_NAME = "semantic-search-fast"
DIMENSION = 384
METRIC = "dotproduct"

# Loading: placeholder for a missing title or subtitle, and number of texts per model call.
MISSING_TEXT = "nan"
BATCH_SIZE = 100

# Search: smoke-test query for a new index, number of matches returned, and result formatting.
SAMPLE_QUESTION = "what is ethics in AI"
TOP_K = 5
SCORE_DECIMALS = 6
PREVIEW_WIDTH = 50
