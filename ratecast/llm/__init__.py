"""Text-corpus operators: cleaning, deduplication, classification and tokenisation."""
