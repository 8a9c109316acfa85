"""Tokenization: encode and decode text, store token ids and pack them into sequences."""
