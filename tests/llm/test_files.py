"""Round trips of token files and web archives, and damage to them."""

import base64
import gzip
import hashlib
import io
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from claimspark.llm import token_files, warc
from claimspark.llm.shared_files import open_random


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, nothing, tokenizer_file, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    files = token_files.write_token_files(documents, str(tmp_path), tokenizer_file, 2)
    found = token_files.read_token_files(files).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == documents.count()
    texts = sorted((-1 if r.doc_id is None else r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in documents.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()[:-1]) for r in found) == texts
    start = 0
    for r in found:
        assert (r.start, r.ids_crc32, len(r.ids)) == (start, zlib.crc32(r.ids), 4 * r.n_tokens)
        start += r.n_tokens
    empty = token_files.write_token_files(nothing, str(tmp_path), tokenizer_file, 2)
    assert token_files.read_token_files(empty).count() == 0


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_equal_those_of_whole_texts_for_any_tokenizer(tokenizer_file, odd_texts, name, by_word):
    path = tokenizer_file.replace("word_bpe_49k.json", name)
    with open(path, encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read(), "<u4")
    assert encoder.by_word == by_word
    texts = [t or "" for t in odd_texts] + [
        "It's Ann's, they'LL say: 'so'. (\u00c9t\u00e9!) end...", "a\u2026. b'. c's. e\u0301. \u039f\u03a3. I\u0307. '' 's 5's 5.5. x\u00a0y.\u2003z;", "A.B.C. \u4f60\u597d\u3002. \U0001f600! _a_ __",
    ]
    whole = Tokenizer.from_file(path)
    for _ in range(2):
        found = encoder.encode([t.encode() for t in texts])
        assert [np.frombuffer(x, "<u4").tolist() for x in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_one_document_is_read_alone_and_checked():
    out = io.BytesIO()
    out.close = lambda: None
    writer = token_files.TokenFileWriter(out, "<u2")
    for doc in range(5):
        writer.add(doc * 10, np.arange(doc * 100, dtype="<u2").tobytes())
    writer.close()

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    file = token_files.TokenFile(Source(out.getvalue()))
    assert file.docs.tolist() == [0, 10, 20, 30, 40]
    assert file.tokens(3).tolist() == list(range(300)) and len(file.tokens(0)) == 0
    damaged = bytearray(out.getvalue())
    damaged[int(file.starts[4]) - 3] ^= 255
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFile(Source(bytes(damaged))).tokens(3)


def test_archives_give_back_all_pages(spark, odd_texts, tmp_path):
    rows = [(i, None if i == 3 else f"http://host/ä {i}\r\nX: y", t) for i, t in enumerate(odd_texts)]
    pages = spark.createDataFrame([*rows, (None, None, "null id"), rows[7]], "page_id long, url string, html string").repartition(3)
    for least in (0, 9):
        archives = warc.write_archives(pages, str(tmp_path), least)
        found = warc.read_archives(archives).collect()
        assert len(found) == len(rows) + 2
        for r in found:
            payload = ("null id" if r.page_id is None else odd_texts[r.page_id] or "").encode()
            equal = [i for i, t in enumerate(odd_texts) if (t or "").encode() == payload]
            revisits = len(payload) >= least and r.page_id is not None and r.page_id != max(equal)
            assert (r.record_type, r.refers_to) == (("revisit", max(equal)) if revisits else ("response", None))
            assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert r.payload is None if revisits else bytes(r.payload) == payload
    assert warc.read_archives(warc.write_archives(pages.filter("false"), str(tmp_path))).count() == 0


def test_each_record_is_a_gzip_member_and_damage_is_found(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "hello"), (2, "http://b/", "world" * 50_000)], "page_id long, url string, html string")
    path = warc.write_archives(pages.coalesce(1), str(tmp_path)).first().path
    with open_random(path) as source:
        data = source.read()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 3
    assert [r["id"] for r in warc.read_records(io.BytesIO(data), False)] == [1, 2]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(data[:-30]), False))
    changed = gzip.decompress(data).replace(b"hello", b"jello")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(changed)), False))
