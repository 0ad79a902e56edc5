"""Approximate metrics from small mergeable sketches, where exact ones would need a full shuffle."""
