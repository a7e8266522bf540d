"""Operators that turn raw web text and chat logs into training data for language models."""
