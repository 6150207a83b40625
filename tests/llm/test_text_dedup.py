"""Line, passage and exact deduplication against brute force over small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from claimspark.llm.block_naming import exact_duplicates
from claimspark.llm.line_dedup import drop_repeated_lines
from claimspark.llm.substring_dedup import drop_repeated_passages

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACE).translate(LOWER)


def listed(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_lines_of_enough_documents_go_everywhere(spark, documents):
    rows = listed(documents)
    docs_of = Counter(k for _, text in rows for k in {key(line) for line in text.split("\n")})
    expected = []
    for doc, text in rows:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or docs_of[key(line)] < 2]
        expected.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = drop_repeated_lines(documents, min_docs=2, filter_bits=2**16).collect()
    assert Counter(map(tuple, found)) == Counter(expected)
    assert sum(e[3] for e in expected) > 4


def test_crowded_filters_change_nothing(spark):
    docs = spark.createDataFrame([(i, "\n".join(f"l{j}" for j in range(i, i + 40))) for i in range(60)], "doc_id long, text string")
    wide, narrow = (sorted(map(tuple, drop_repeated_lines(docs, min_docs=40, filter_bits=b).collect())) for b in (2**20, 2**16))
    assert wide == narrow and sum(r[3] for r in wide) > 0


def test_first_document_may_keep_its_line(spark):
    docs = spark.createDataFrame([(3, "Menu\na"), (1, "b\nmenu \nMENU"), (2, "menu")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_docs=3, keep_first=True).collect()}
    assert kept == {1: "b\nmenu ", 2: "", 3: "a"}


def repeated_words(rows, window):
    seen, expected = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        covered = [False] * len(words)
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            if passage in seen:
                covered[i : i + window] = [True] * window
            seen.add(passage)
        kept = [w for w, c in zip(words, covered, strict=True) if not c]
        expected.append((doc, " ".join(kept), len(words), sum(covered)))
    return expected


def test_passages_that_stand_earlier_go(spark):
    draw = random.Random(1)
    shared = [" ".join(draw.choices("abcdefgh", k=30)) for _ in range(4)]
    rows = [(i, " ".join(x for _ in range(4) for x in (draw.choice(shared), *draw.choices("abcdefgh", k=draw.randint(0, 15))))) for i in range(40)]
    rows += [(50, rows[7][1]), (51, ""), (52, "a " * 200), (None, rows[3][1][:80])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window in (5, 20):
        found = drop_repeated_passages(docs, window, filter_bits=2**18).collect()
        assert Counter(map(tuple, found)) == Counter(repeated_words(rows, window))


def test_passages_of_odd_rows(documents, nothing):
    found = drop_repeated_passages(documents, filter_bits=2**18).collect()
    assert len(found) == documents.count()
    assert sum(r.n_removed for r in found) >= 60_000  # two copies of the long text
    assert drop_repeated_passages(nothing, filter_bits=2**16).count() == 0
    assert drop_repeated_lines(nothing, filter_bits=2**16).count() == 0


def test_equal_texts_share_a_group(spark, documents, nothing):
    rows = listed(documents)
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text.translate(LOWER)].append(doc)
    largest = {t: max((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    for common_rows, block_bytes in ((1000, 8192), (1, 7)):
        found = exact_duplicates(documents, block_bytes=block_bytes, common_rows=common_rows).collect()
        digest = lambda t: hashlib.sha256(t.translate(LOWER).encode()).hexdigest()
        expected = Counter((d, largest[t.translate(LOWER)], len(groups[t.translate(LOWER)]), digest(t)) for d, t in rows)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        assert Counter(r.text_sha256 for r in found if r.kept) == Counter(digest(t) for t in groups)
    assert exact_duplicates(nothing).count() == 0
