"""Sinks: saved graphs, CSV exports, manifests."""
