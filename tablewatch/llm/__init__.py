"""Text and vector jobs for preparing training data: extraction, tokens, mixing, sharding and search."""
