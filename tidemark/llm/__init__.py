"""Training-data operators over documents and web pages: deduplication, tokenizing, filtering, extraction, packing."""
