"""Default settings shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

# Files in the tokenizer folder.
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"

# Weights assigned to sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set that is excluded from all training.

    Documents with a null id evaluate to null and are also excluded from training.
    """
    return crc32(col("doc_id").cast("string")) % 5 == 0
