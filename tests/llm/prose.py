"""Synthetic text for the corpus tests."""

import random

from foldmill.functions.frames import create_local_df

SYLLABLES = {
    "north": "ka lo mi tu ren sva ek jo".split(),
    "south": "ción ba que dro llo es ña ri".split(),
    "west": "th ing ow ea st wh er ble".split(),
    "east": "на ко ст ра ви до ел ми".split(),
}


def prose(seed, words=60, language="north") -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def documents(spark, texts):
    """Create a DataFrame from (doc_id, text) tuples or from plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id long, text string")


def find_connected_components(n_nodes, has_edge) -> list[int]:
    """Return the smallest node ID in each node's connected component, using brute-force pairwise comparison."""
    component_ids = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if component_ids[i] != component_ids[j] and has_edge(i, j):
                min_id, max_id = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return component_ids
