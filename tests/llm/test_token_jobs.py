import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickwise.llm.ans import FrequencyTable, decode_block, encode_block
from tickwise.llm.packing import best_fit_plan, pack_documents
from tickwise.llm.token_files import read_token_files, write_token_files
from tickwise.llm.token_ids import ByteLevelEncoder, WordEncoder, read_definition, tokenizer_path
from tickwise.session import scratch_path

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length int, task string"
# Made up for the tests: texts with odd white space, control characters, several scripts and special tokens' names.
TEXTS = [None, "", " ", "a", "a  b", " Don't stop. ", "x\n\ny", "!\x1c?  b", "é é ß Σας İ", "中文 字", "\x85a\xa0b",
         "<|endoftext|> a", "word " * 3000, "x" * 5000, "same text", "same text"]


def ids_by_library(path, text):
    tokenizer = Tokenizer.from_str(read_definition(path))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("encoder, path", [(ByteLevelEncoder, BYTES), (WordEncoder, WORDS)])
def test_ids_equal_the_library(encoder, path):
    own = encoder(read_definition(path))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from("aB 'sté1²!\n\t\x1d\x00ßΣ中"), max_size=20), max_size=3))
    def same(texts):
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    same()


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=400), st.integers(1, 40))
def test_coded_block_round_trip(values, lanes):
    ids = np.array(values, "<u4")
    table = FrequencyTable.of(ids)
    states, words = encode_block(ids, table, lanes)
    assert decode_block(states, words, len(ids), table).tolist() == values


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 60), min_size=1))
def test_plan_is_best_fit_over_single_pieces(counts):
    free = []  # the plain version: each piece goes to the fullest sequence that still holds it
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fitting = [k for k in range(len(free)) if free[k] >= length]
        if fitting:
            free[min(fitting, key=lambda k: free[k])] -= length
        else:
            free.append(32 - length)
    held = defaultdict(list)
    ranks = defaultdict(int)
    for length, first, slots, per, sequence, offset in best_fit_plan(counts, 32):
        assert first == ranks[length]
        ranks[length] += slots
        for r in range(slots):
            held[sequence + r // per].append((offset + r % per * length, length))
    assert dict(ranks) == counts
    assert len(held) == len(free)
    for pieces in held.values():
        assert_gapless(pieces, 32)


def assert_gapless(pieces, capacity):
    end = 0
    for offset, length in sorted(pieces):
        assert offset == end
        end += length
    assert end <= capacity


def test_packing_keeps_every_token(spark):
    docs = spark.createDataFrame([(k, text, 7, "x") for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)
    rows = pack_documents(docs, BYTES, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids)
    for k, text in enumerate(TEXTS):
        pieces = sorted(by_doc[k], key=lambda r: r.piece)
        want = np.array([*ids_by_library(BYTES, text), 2], "<u4")
        assert b"".join(r.ids for r in pieces) == want.tobytes()
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)]).tolist()[:-1]
        assert len(pieces) == -(-len(want) // 1024) and all(r.length == 1024 for r in pieces[1:])
    for pieces in by_sequence.values():
        assert_gapless(pieces, 1024)


def test_token_files_round_trip(spark):
    rows = [(k, text, 7, "x") for k, text in enumerate(TEXTS)] + [(3, "again", 7, "x"), (None, "no id", 7, "x")]
    folder = scratch_path(spark, "test-token-files")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, WORDS, segment_ids=3000)
    got = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)]).tolist()[:-1]
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[doc_id].append(np.array([*ids_by_library(WORDS, text), 2], "<u4").tobytes())
    for r in got:
        assert bytes(r.ids) in texts[r.doc_id] and r.ids_crc32 == zlib.crc32(r.ids) and r.n_tokens * 4 == len(r.ids)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, BYTES).count() == 0
    folder = scratch_path(spark, "test-token-files")
    write_token_files(none, folder, WORDS)
    assert read_token_files(spark, folder).count() == 0


def test_vocabulary_is_never_copied():
    package = os.path.dirname(os.path.dirname(os.path.abspath(read_token_files.__code__.co_filename)))
    assert not [f for _, _, files in os.walk(package) for f in files if f.endswith((".json", ".model", ".tiktoken"))]
    assert json.loads(read_definition(BYTES))["model"]["type"] == "BPE"
