"""Totals and rankings of orders, customers, products and regions."""
