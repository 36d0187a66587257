"""Small synthetic corpora and shared test helpers."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

# Rows every operator must handle: null ID, null or blank text, and duplicate IDs with identical or conflicting text.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-7, None),
    (-6, ""),
    (-5, " \t\n\x0b\x0c\r "),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-3, "a lesser text"),
    (-3, "the greater text"),
    (2**62 + 1, "naïve   café 漢字 🙂 \x00 end"),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def expected_corpus_texts(rows):
    """Return a mapping of document ID to text, sorted by ID and following the rules of ``Corpus.of``."""
    texts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return dict(sorted(texts.items()))


def random_words(rng, n_words, n_distinct=300):
    """Generate random words with a skewed frequency distribution."""
    return [
        f"w{int(n_distinct ** rng.random())}{'é' * (rng.random() < 0.05)}"
        for _ in range(n_words)
    ]


def apply_word_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def make_overlapping_corpus(seed, n_documents=80, max_words=120):
    """Generate documents with shuffled IDs, exact and near duplicates, shared passages and internal repetition."""
    rng, texts = random.Random(seed), []
    for _ in range(n_documents):
        variant = rng.randrange(6) if texts else 0
        new_words = random_words(rng, rng.randrange(1, max_words))
        source = rng.choice(texts) if texts else new_words
        excerpt = source[rng.randrange(len(source) + 1) :][: rng.randrange(max_words)]
        variants = [
            new_words,
            source,
            apply_word_edits(rng, source, 3),
            new_words + excerpt + new_words[:5],
            new_words[:3] * 20,
            excerpt + new_words[:2] + excerpt,
        ]
        texts.append(variants[variant])
    doc_ids = rng.sample(range(10 * n_documents), n_documents)
    return [
        (doc_id, rng.choice([" ", " ", " ", "\n", " \t"]).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
