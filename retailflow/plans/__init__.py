"""Retail business logic, with one package per domain.

Each package contains DataFrame transformations, a ``jobs`` module that runs them on a directory of
input tables, and a ``sql`` directory with the equivalent queries in plain SQL.
"""
