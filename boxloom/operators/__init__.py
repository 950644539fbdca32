"""DataFrame operators over the labelling tables."""
