"""Nested JSON documents of products, customers and regions."""
