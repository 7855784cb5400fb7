"""Data sources and storage: exports, databases, the lake and the warehouse."""
