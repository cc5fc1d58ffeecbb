"""Readers and writers for the recommender's tables and models."""
