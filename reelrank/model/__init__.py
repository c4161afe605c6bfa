"""Training, persistence, vector search and evaluation for rating models."""
