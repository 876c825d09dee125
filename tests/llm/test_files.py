"""Operators that write binary files and read them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import zlib
from glob import glob

import numpy as np
from corpus_rows import CLASHING, docs, words
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlens.llm.storage import new_folder
from orderlens.llm.token_ids import WordEncoder, read_token_ids, write_token_ids
from orderlens.llm.warc import read_archives, write_archives

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DIRECT = Tokenizer.from_file(PATH)
SMALL = WordEncoder(PATH, words=50)  # soon full


def direct(text: str | None) -> bytes:
    return np.array(DIRECT.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.text("aZé'sSTreVEll ,.!12İſKΣςé \x1c\x85<|>²中\n", max_size=30)), max_size=5))
def test_remembered_words_encode_like_whole_texts(texts):
    assert SMALL.encode(texts) == [direct(t) for t in texts]


def test_an_encoder_reserves_little_memory():
    arrays = [x for x in vars(WordEncoder(PATH)).values() if isinstance(x, np.ndarray)]
    assert sum(x.nbytes for x in arrays) < 20 * 2**20


def test_token_ids_round_trip(spark):
    rows = [(900 - i, " ".join(words(i, i % 90))) for i in range(200)] + [(5, None), (6, ""), (6, "again"), (None, "first"),
                                                                        (7, "long " * 50_000), (8, "<|endoftext|>")]
    folder = new_folder(spark, "ids")
    index = write_token_ids(docs(spark, rows, CLASHING), folder, PATH, 2)
    got = read_token_ids(index, folder).orderBy("start").collect()
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(direct(text) + b"\2\0\0\0")
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert all(bytes(r.ids) in texts[r.doc_id] and r.n_tokens == len(r.ids) // 4 for r in got)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    one = read_token_ids(index.where("doc_id = 850"), folder).collect()
    assert [bytes(r.ids) for r in one] == texts[850]
    assert write_token_ids(docs(spark, []), new_folder(spark, "ids"), PATH, 2).count() == 0


PAGES = "page_id long, url string, html string, size string, sha1 string"


def archive(spark, rows, **options):
    folder = new_folder(spark, "warc")
    written = write_archives(spark.createDataFrame([(*r, "x", "x") for r in rows], PAGES), folder, **options)
    return folder, read_archives(written, folder, chunk=1000)


def test_archives_round_trip_in_chunks(spark):
    big = "é" * 100_000 + "end"
    rows = [(1, "http://a.example/", "same"), (2, "http://b.example/\n x", "same"), (3, None, big), (4, "u", None), (5, "u", ""),
            (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", "same")]
    folder, read = archive(spark, rows)
    records = {}
    for r in read.orderBy("page_id", "chunk").collect():
        records.setdefault(r.page_id, []).append(r)
    assert {i: (x[0].record_type, x[0].refers_to) for i, x in records.items()} == {
        1: ("revisit", 7), 2: ("revisit", 7), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None),
        6: ("response", None), 7: ("response", None)}
    for page_id, _, html in rows:
        chunks, payload = records[page_id], (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (chunks[0].payload_bytes, chunks[0].payload_digest) == (len(payload), digest)
        if chunks[0].record_type == "response":
            assert b"".join(x.data for x in chunks) == payload and max(len(x.data) for x in chunks) <= 1000
            assert chunks[-1].last and chunks[-1].bytes_so_far == len(payload) and chunks[-1].digest_so_far == digest
    for name in glob(f"{folder.removeprefix('file:')}/*.warc.gz"):  # each record is a gzip member of its own
        data = open(name, "rb").read()
        while data:
            member = zlib.decompressobj(31)
            assert member.decompress(data).startswith(b"WARC/1.1\r\n")
            data = member.unused_data
        gzip.open(name).read()


def test_small_payloads_repeated_rows_and_no_rows(spark):
    _, read = archive(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (3, "u", "abc"), (None, "u", "abc")], min_payload=3)
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in read.collect()) == [
        ("1", "response", None), ("2", "response", None), ("3", "response", None), ("3", "response", None), ("None", "revisit", 3)]
    assert archive(spark, [])[1].count() == 0
