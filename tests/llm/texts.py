"""Made-up documents with the cases that operators must survive."""

from __future__ import annotations

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch moor north oasis plume quartz ridge shoal tarn".split()


def prose(seed: int, n: int) -> str:
    """Words that no other seed shares five in a row of."""
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(500)}" for _ in range(n))


PASSAGE = prose(1, 70)
LONG = prose(2, 3000)

#: (doc_id, text): equal rows of text, near copies, shared passages, odd spaces, scripts, nothing at all.
DOCS = [
    (5, prose(3, 120)),
    (3, prose(4, 40) + " " + PASSAGE + "\n" + prose(5, 30)),
    (9, PASSAGE + " " + prose(6, 20)),
    (7, prose(3, 120)),
    (8, prose(3, 119)),
    (12, "\t ".join(prose(7, 90).split())),
    (10, "Grüße aus Köln heute " + PASSAGE.upper()),
    (11, "one two three"),
    (14, "ONE two three"),
    (15, "one two"),
    (20, None),
    (21, ""),
    (22, " \n\t "),
    (30, LONG),
    (31, LONG[:9000] + " changed " + LONG[9000:]),
    (32, "same " * 300),
    (33, "same " * 280),
]


def frame(spark, rows=DOCS, id_name="doc_id"):
    """The documents with extra columns named like those that operators add."""
    extra = [(i, t, "a", 1.0, -1, None) for i, t in rows]
    return spark.createDataFrame(extra, f"{id_name} long, text string, source string, score double, n_words int, size string")
