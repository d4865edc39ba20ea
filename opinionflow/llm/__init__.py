"""Preparation of language-model training data: each module holds one operation on documents
or web pages, with the job that applies it to a landed table."""
