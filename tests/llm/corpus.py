"""Generators for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Longer than the amount of text that a task processes at a time.
VERY_LONG_TEXT = " ".join(f"long{i % 70_001}" for i in range(0, 750_000, 3))


def prose(chance, n_words, vocabulary=3_000):
    return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(chance, text, n_edits):
    words = text.split()
    for position in chance.sample(range(len(words)), n_edits):
        words[position] = f"edit{chance.randrange(10**9)}"
    return " ".join(words)


def junk(chance, n_words):
    words = prose(chance, n_words).split()
    return chance.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:2] * (n_words // 2)),
        ]
    )


def write_corpus(output_dir, **tables):
    """Write all corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def make_synthetic_corpus():
    """Build corpus tables with clean documents (IDs below 200) and injected defects.

    The ID range identifies the defect: low quality (2xx), duplicates (3xx), benchmark contamination (4xx),
    and null or blank text (5xx).
    """
    rng = random.Random(0)
    items = [
        (7, prose(rng, 30)),
        (10, prose(rng, 20)),
        (11, "Short ITEM, whole."),
        (12, None),
        (13, "?!"),
    ]
    texts = {doc_id: prose(rng, rng.randrange(40, 200)) for doc_id in range(200)}
    texts[199] = f"{prose(rng, 400)} {' '.join(items[0][1].split()[:13])} É é x"
    texts |= {200 + offset: junk(rng, 60) for offset in range(60)}
    texts |= {
        300: texts[0],
        301: texts[1].replace(" ", "\t\n", 9),
        302: f"{texts[2]} w1",
        303: texts[0],
    }
    texts |= {
        400: f"{prose(rng, 50)} {items[0][1]} {items[1][1]}",
        401: f"{prose(rng, 40)} short item; Whole",
    }
    texts |= {500: None, 501: "", 502: " \n"}
    documents = [
        (doc_id, text, None, [None, "a", "b", "é"][doc_id % 4], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id in range(0, 260, 2)] + [
        (1, None, None),
        (9_999, 1, 1),
    ]
    pages = [
        (page_id, f"https://example.org/{page_id % 7}", text)
        for page_id, text in texts.items()
    ]
    vectors = [
        (vec_id, [rng.gauss(0, 1) for _ in range(8)]) for vec_id in range(200)
    ] + [(250, None), (300, [0.0] * 8)]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": items,
        "pages": pages,
        "embeddings": vectors,
    }
