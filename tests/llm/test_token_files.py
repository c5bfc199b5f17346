"""Round trip of ids through the files and look-ups by key; the texts are made up."""

import random

import numpy as np
from tokenizers import Tokenizer

from vaxlake.llm import token_files
from vaxlake.llm.encoding import tokenizer_file
from vaxlake.llm.perfect_hash import PerfectHash


def test_perfect_hash_fills_its_slots():
    for n in (0, 1, 2, 9, 5000):
        keys = np.unique(np.random.default_rng(n).integers(-(1 << 60), 1 << 60, n))
        slots = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes()).slots(keys)
        assert sorted(slots.tolist()) == list(range(len(keys)))


def test_reads_back_what_was_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 2000)
    monkeypatch.setattr(token_files, "BUCKET", 40)
    rng = random.Random(1)
    rows = [(i * 7 - 50, " ".join(rng.choices(["tree", "Ünder", "42", "\n"], k=rng.randrange(90))), 5) for i in range(300)]
    rows += [(5000, None, 1), (5001, "", 1), (5002, "long " * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs.unionByName(spark.createDataFrame([(None, "no key", 1)], docs.schema)).repartition(4), folder, tokenizer_file(), 2)
    library, start, want = Tokenizer.from_file(tokenizer_file()), 3, []
    for i, text, _ in sorted(rows):
        ids = library.encode(text or "").ids + [2]
        want.append((i, start, ids))
        start += len(ids)
    got = token_files.read_tokens(docs.unionByName(spark.createDataFrame([(9999, "never stored", 1)], docs.schema)), folder).collect()
    assert sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, str(tmp_path / "none"), tokenizer_file(), 2)
    assert token_files.read_tokens(none, str(tmp_path / "none")).count() == 0
