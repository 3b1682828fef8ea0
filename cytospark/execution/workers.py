"""Reduce per-task overhead in reused Python workers."""

import gc

# An interpreter may start with a few hundred frozen objects; imported libraries add far more.
_LIBRARY_OBJECTS = 10_000


def freeze_libraries() -> None:
    """Exclude already loaded objects from garbage collection. Only the first call has an effect.

    Workers run a garbage collection after every task. Scanning all pandas and PyArrow objects takes
    about 50 ms, longer than a short training iteration. Objects created later are collected as
    usual.
    """
    if gc.get_freeze_count() < _LIBRARY_OBJECTS:
        gc.freeze()
