"""Corpus operators for language-model training data: deduplication, language
identification, tokenisation, packing, page text extraction and licence scans."""
