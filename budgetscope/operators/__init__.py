"""DataFrame operators of the welfare analysis."""
