"""Text-corpus operators: cleaning, near duplicates, scoring, tokens, packing, web archives."""
