"""Readers and writers: the mail corpus, incoming mail and stored models."""
