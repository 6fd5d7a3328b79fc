"""Small collections of texts, made up for the tests."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, kept boolean, n_words string"


def odd_documents(spark, seed: int = 5):
    """Shared passages, copies, periodic, empty, null and long texts; and columns named like results."""
    pick = random.Random(seed)
    words = [f"w{n}" for n in range(30)] + ["é", "the"]
    passages = [[pick.choice(words) for _ in range(pick.choice([60, 120, 300]))] for _ in range(8)]
    rows = []
    for n in range(80):
        text = []
        for _ in range(pick.randint(0, 3)):
            part = list(pick.choice(passages))[pick.randint(0, 40):][:pick.randint(20, 250)]
            for _ in range(pick.choice([0, 0, 1, 3])):
                part[pick.randrange(len(part))] = f"x{pick.randint(0, 99)}"
            text += part
        rows.append((n, " ".join(text)))
    rows += [(200, "a" * 700), (201, "b" * 50 + "a" * 300), (202, "ab" * 200), (203, "the " * 400), (204, None), (205, ""),
             (206, "a " * 300 + "the " * 300), (207, "a " * 300 + "the " * 100), (208, "\n\n \t"), (209, "Tie\nTie\nTie\n" * 9)]
    return spark.createDataFrame([(i, t, None, "clash") for i, t in rows], SCHEMA).repartition(5)


def texts(documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in documents.collect()}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)
