"""Token ids, counts, packing and fertility against the tokenizer library."""

from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kpiforge.llm.packing import pack_documents
from kpiforge.llm.quality import Band, document_quality, keep_good_documents
from kpiforge.llm.prefix_tokens import PrefixTokens
from kpiforge.llm.token_counts import chars_within, prefix_token_counts, tokens_within
from kpiforge.llm.vocabularies import byte_level_ids, tokenizer_path
from kpiforge.llm.words import text_bytes, window_hashes
from tests.llm.conftest import words

ODD = ["a  b", "é é  é  x", "x <|endoftext|> y", "  a\n\n b\t c <| d", "it's a\n b", "   b c", "b ", " é"]
# Made up for the tests: no white space, contractions, special tokens, and characters that change those before them.
UNUSUAL = ["我们的中国人民大学很好" * 40, "we'll they're 'tis rock'n'roll '' 's", "x<|endoftext|>y <|startoftext|", "e\u0301te\u0301 o\u0323\u0301",
           "2024-01-02T03:04 3.14e10", "\u00a0a\u3000b", "\n\n a'", "'", "word" * 900]


def test_window_hashes_tell_runs_apart():
    values = np.random.default_rng(0).integers(0, 3, 300, dtype=np.uint64)
    for size in (1, 2, 5, 35):
        runs = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
        assert len(set(zip(runs, window_hashes(values, size)))) == len(set(runs)) == len(set(window_hashes(values, size)))


def test_byte_level_ids_equal_the_library(texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    given = [text or "" for text in texts.values()] + ODD
    ids, at = byte_level_ids(*text_bytes(pa.array(given)), tokenizer_path("byte_bpe_50k.tiktoken"))
    for i, text in enumerate(given):
        assert ids[at[i] : at[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_prefix_counts(spark, docs, texts, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    given = texts | {100 + i: text for i, text in enumerate(UNUSUAL + ODD)}
    more = spark.createDataFrame([(100 + i, text) for i, text in enumerate(UNUSUAL + ODD)], "doc_id long, text string")
    counts = prefix_token_counts(docs.select("doc_id", "text").union(more), path)
    rows = counts.withColumns({"fit": chars_within(20), "used": tokens_within(50), "none": tokens_within(0)}).collect()
    assert len(rows) == len(given)
    for row in rows:
        text = given[row.doc_id] or ""
        assert (row.n_bytes, row.n_chars) == (len(text.encode()), len(text)) and len(row.prefix_tokens) == len(text)
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        for chars in {*range(1, min(len(text), 200) + 1), *range(max(1, len(text) - 3), len(text) + 1)}:
            assert row.prefix_tokens[chars - 1] == len(library.encode(text[:chars], add_special_tokens=False).ids)
        assert row.fit == max([i for i, n in enumerate(row.prefix_tokens, 1) if n <= 20], default=0)
        assert (row.used, row.none) == ([0, *row.prefix_tokens][min(50, len(text))], 0)
    assert prefix_token_counts(no_docs, path).count() == 0


def test_prefixes_of_random_stretches():
    path = tokenizer_path("word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), PrefixTokens(path)
    parts = [*"aaabehinorstlvdm''.,-12ABE\u00e9\u0301\u0323\u0130\u6211\u7684\uff0c\u1112\u1161\u11ab\u00a0\u200d", "<|endoftext|>", "<|", "the"]
    random = Random(5)
    for text in sorted("".join(random.choices(parts, k=random.randint(1, 9))) for _ in range(3000)):
        encoded = library.encode_batch_fast([text[:i] for i in range(1, len(text) + 1)], add_special_tokens=False)
        assert counter.counts(text) == [len(one.ids) for one in encoded], text


@pytest.mark.parametrize("shares", [None, {"s0": 1.0, "s1": 3.0}])
def test_packing_round_trip(docs, texts, no_docs, shares):
    library, ranks = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), tokenizer_path("byte_bpe_50k.tiktoken")
    pieces = pack_documents(docs, ranks, window=256, quantum=32, shares=shares).collect()
    for doc, own in groupby(sorted(pieces, key=lambda p: (p.doc_id, p.start)), lambda p: p.doc_id):
        ids = b"".join(p.ids for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert sorted(filled) == list(range(len(filled))) and {filled[i] for i in range(len(filled) - 1)} == {256}
    assert pack_documents(no_docs, ranks).count() == 0


def test_quality(docs, texts, no_docs):
    model = tokenizer_path("piece_bpe_32k.model")
    for row in document_quality(docs, model, {"": Band()}).collect():
        text, w, seen, repeated = texts[row.doc_id] or "", words(texts[row.doc_id]), set(), 0
        for line in text.split("\n"):
            repeated += bool(words(line)) and line in seen
            seen.add(line)
        triples = list(zip(w, w[1:], w[2:]))
        often = {t for t in set(triples) if triples.count(t) > 1} if len(w) < 500 else set(triples[1:])
        covered = {j for i, t in enumerate(triples) if t in often for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(w), sum(map(len, w)), repeated, len(covered))
        assert row.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    kept = keep_good_documents(docs, model, {"": Band(min_chars_per_token=0.5, min_entropy=1.0)})
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
    assert document_quality(no_docs, model).count() == 0


def test_bands_tell_labelled_documents_apart(spark, data_root):
    base = f"{data_root}/sf0.01"
    judged = document_quality(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"))
    rows = judged.filter("not base_failed").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").collect()
    rejected = {quality: [not row.kept for row in rows if row.quality == quality] for quality in (0, 1)}
    assert sum(rejected[0]) > 0.5 * len(rejected[0])
    assert sum(rejected[1]) < 0.03 * len(rejected[1])
