"""Training-data preparation: filtering, deduplication, scoring, archiving and mixing of text corpora."""
