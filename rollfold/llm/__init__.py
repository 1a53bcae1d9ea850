"""Operators that turn raw text, vectors and dialogues into training data for language models."""
