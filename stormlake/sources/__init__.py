"""Data sources and storage layers: network, object store, raw zone and lake."""
