"""Operators that turn raw text, pages, chats and embeddings into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as an empty string, and text is always processed in full.
* An empty input DataFrame produces an empty result with the usual output schema.
* An operator that adds columns overwrites input columns of the same name and passes all others through unchanged.
"""
