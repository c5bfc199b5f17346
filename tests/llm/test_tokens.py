"""Counts and packing against the library and each other; the texts are made up."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from vaxlake.llm.encoding import tokenizer_file
from vaxlake.llm.packing import pack
from vaxlake.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, ids int, lane string"


def made_up(n=300):
    rng = random.Random(3)
    words = ["tree", "Ünder", "42", "ships,", "a", "quietly", "\n", "end."]
    texts = [None, "", " ", "word " * 9000, *(" ".join(rng.choices(words, k=int(rng.paretovariate(0.9) * 40) % 5000)) for _ in range(n))]
    return [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (1, "", 1, "x")]


def test_counts_equal_the_library(spark):
    rows = made_up()
    library = Tokenizer.from_file(tokenizer_file())
    want = sorted((i if i is not None else -1, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t, *_ in rows)
    got = count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file(), 512).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_every_id_is_packed_once(spark):
    rows = [r for r in made_up() if r[0] is not None][:-1]
    library = Tokenizer.from_file(tokenizer_file())
    got = pack(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer_file(), end_id=1, open_sequences=8).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text, *_ in rows:
        want = library.encode(text or "").ids + [1]
        parts = sorted(docs[i])
        assert [x for _, ids, _ in parts for x in ids] == want
        assert all(total == len(want) for *_, total in parts)
        assert [s for s, *_ in parts] == np.cumsum([0] + [len(ids) for _, ids, _ in parts])[:-1].tolist()
    used = 0
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 2048
        used += sum(n for _, n in places)
    assert used / (2048 * len(sequences)) > 0.97


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, tokenizer_file(), 9).count() == pack(none, tokenizer_file(), 1).count() == 0
