"""SQL fragments for expressions that repeat over many columns.

A wide projection written as SQL text needs a single JVM call, whereas the Column API needs
several calls per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Render a scalar, sequence or mapping as a SQL literal. Doubles keep full precision."""
    if isinstance(value, np.ndarray | np.generic):
        value = value.tolist()
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value}L)"
        case float() if math.isfinite(value):
            return f"({value!r}D)"
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case str():
            # Hex literals are unaffected by the parser's escape settings and by ${...} substitution.
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
        case Mapping():
            return f"map({', '.join(literal(part) for item in value.items() for part in item)})"
        case list() | tuple():
            return array_of(literal(item) for item in value)
    raise TypeError(f"no SQL constant for a value of type {type(value).__name__}")


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def codegen_barrier(expression: str) -> str:
    """Wrap an expression so it is evaluated once, outside whole-stage code generation, with the same result.

    When fused with adjacent operators, a long expression ends up in one method that is too large for the
    JVM to JIT-compile, and runs ten times slower. An operator containing a lambda is never fused, so Spark
    splits its generated code into small methods.
    """
    return f"IF(exists(array(TRUE), always -> always), {expression}, NULL)"


def count_true(conditions: Iterable[str]) -> str:
    """Return SQL that counts the true conditions in each row, treating null as false."""
    return (
        f"({' + '.join(f'IF({condition}, 1, 0)' for condition in conditions) or '0'})"
    )


def is_finite(expression: str) -> str:
    """Return SQL that tests for a finite number. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"coalesce(abs(CAST({expression} AS DOUBLE)) < {literal(math.inf)}, FALSE)"


def finite_or_null(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"CAST({quoted(name)} AS DOUBLE)"
    return f"IF(abs({value}) < {literal(math.inf)}, {value}, NULL)"


def round_to_significant_bits(expression: str, bits: int) -> str:
    """Return SQL that rounds a double to `bits` significant bits using Veltkamp splitting, which preserves order."""
    value = f"({expression})"
    scaled = f"({expression}) * {literal(2.0 ** (53 - bits) + 1)}"
    return f"IF(abs({value}) < 1e290D, {scaled} - ({scaled} - {value}), signum({value}) * 1e300D)"


def seeded_hash(keys: Iterable[str], seed: int) -> str:
    """Return SQL for a pseudo-random long that depends only on the row's key and the seed.

    The hash is deterministic across partitionings and task retries. Distinct values of a
    single integer key never collide.
    """
    return f"xxhash64({literal(seed)}, {', '.join(map(quoted, keys))})"
