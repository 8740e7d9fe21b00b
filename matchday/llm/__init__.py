"""Training-text operators: page text extraction, vector search, chat
formatting, language identification, duplicate and repeat removal, benchmark
decontamination, secret scans and tokenisation.

Nothing else in the library imports this subpackage.
"""
