"""Operators that prepare text, page and vector tables for model training.

Each module holds one operator with a general DataFrame interface; ``queries``
holds the thin jobs that read a folder of tables and reduce the operators'
outputs to per-row digests.
"""
