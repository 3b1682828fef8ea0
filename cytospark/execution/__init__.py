"""Execution utilities that keep operators parallel, memory-bounded and fault-tolerant."""
