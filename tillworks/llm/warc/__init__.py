"""WARC archives (ISO 28500) and Merkle tree integrity audits of their replicas."""
