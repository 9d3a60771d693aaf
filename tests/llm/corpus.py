"""Small made-up corpora with odd rows, and plain implementations to compare with."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, source string, key string, hash long"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def documents(spark, texts: list[str | None], first: int = 0):
    """Rows with extra columns whose names the operators use inside; the second row comes twice."""
    rows = [(first + i, t, f"s{i % 4}" if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[1:2], DOC_SCHEMA)


def groups(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest member of each element's connected group."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low
