"""Batch jobs for the loan warehouse, composed from sources and operators."""
