"""Preparing large text collections for language-model training.

Each module holds one operator; ``queries`` applies them to whole tables.
"""
