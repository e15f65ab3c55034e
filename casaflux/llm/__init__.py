"""Jobs that turn a corpus of documents into clean, balanced and packed language-model training data."""
