"""Text-corpus preparation for language-model training: tokenizing, chat
formatting, de-duplication, vector search, packing, quality and language
filters, fingerprints and page text extraction."""
