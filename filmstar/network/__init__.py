"""Collaboration analysis jobs over the bipartite graph of people and films linked by credits."""
