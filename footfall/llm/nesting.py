"""Trampoline for recursion of any depth: a generator yields its recursive calls and receives their results."""

from collections.abc import Generator
from typing import Any


def run_trampolined(generator: Generator) -> Any:
    """Run ``generator`` and return its result, using an explicit stack to avoid Python's recursion limit."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result
