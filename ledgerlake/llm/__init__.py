"""Preparing text, pages, vectors and chats as language-model training data."""
