"""Audience, traffic, journey, location and identity analytics over the entity tables."""
