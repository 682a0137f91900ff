"""Small synthetic corpora with duplicates, shared passages and edge-case rows."""

import random
from collections import Counter

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Zwei Wörter",
    "\x00",
    "a b 😀 c",
    "la " * 700,
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "id",
    "digest",
    "first",
    "group",
    "key",
    "row",
    "cost",
    "kept",
    "spans",
    "n_words",
]


def generate_text(rng, n_words, vocabulary=400):
    return " ".join(f"w{int(vocabulary ** rng.random())}é" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def generate_corpus_rows(seed, n_originals=30):
    """Generate (doc_id, text) rows, including null IDs, duplicate IDs and a duplicate row."""
    rng = random.Random(seed)
    passages = [generate_text(rng, rng.randint(5, 90)) for _ in range(4)]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(n_originals):
        text = generate_text(rng, rng.choice([3, 20, 60, 150, 520]))
        texts += [text] * rng.choice([1, 1, 2, 4])
        texts += [
            apply_random_edits(rng, text, rng.randint(1, 5))
            for _ in range(rng.choice([0, 1, 6]))
        ]
        texts.append(
            f"{generate_text(rng, 30)}\n{rng.choice(passages)}  {generate_text(rng, 30)}"
        )
    texts += [texts[-1].replace(" ", "\t"), texts[-1].upper(), passages[0] * 2]
    rng.shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[5],
        (rows[6][0], rows[9][1]),
        (None, generate_text(rng, 70)),
        (None, rows[7][1]),
    ]


def make_documents_df(spark, rows, **extra_columns):
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_multiset(df, *columns):
    """Collect the selected columns into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
