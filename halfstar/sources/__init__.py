"""I/O utilities for reading inputs, publishing outputs and materializing intermediate tables."""
