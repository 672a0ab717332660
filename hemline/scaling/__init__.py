"""Domain-independent utilities for skew handling and fault tolerance at any data size."""
