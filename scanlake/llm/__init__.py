"""Text operators for preparing training corpora: filters, scans, duplicates, tokens, packing, web archives."""
