"""Operators for preparing language-model training data: removal of repeated
text, quality scoring, tokenising, packing, fingerprints, web archives and
nearest-neighbour search.  Nothing else in the library imports this subpackage."""
