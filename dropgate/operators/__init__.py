"""Feed-agnostic DataFrame transformations. Feed-specific behavior is supplied by a ``Feed``."""
