"""Batch jobs with side effects: loading files, saving models, publishing to topics and updating tables."""
