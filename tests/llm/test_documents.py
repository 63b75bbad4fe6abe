"""Document operators against plain restatements of their rules, on small rows made up here."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from cohortkit.llm import packing
from cohortkit.llm.decontamination import best_match, with_leaks
from cohortkit.llm.language import language_of, train
from cohortkit.llm.licences import scan_licences
from cohortkit.llm.packing import TokenIds, pack, plan
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.scoring import score_documents
from cohortkit.llm.simhash import codeword_index, fingerprint, near_duplicates, nearby_codewords
from cohortkit.llm.token_counts import LongestMatch, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, component string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubdkmnrst") for _ in range(pick.randint(2, 6))) for _ in range(words))


def corpus():
    """Made-up texts: copies, near copies, nulls, blanks, repeats within and between documents, one long text."""
    shared, long = prose(1, 60), prose(2, 3000)
    near = shared.split()
    near[30] = "changed"
    texts = [shared, shared, " ".join(near), None, "", " \n\t ", "one", "Two words", prose(3, 25) + "\n" + shared, "la " * 90,
             long, long[:4000] + " tail " + prose(4, 50), prose(5, 19), prose(5, 20), "été où\u00a0ça " * 12, prose(6, 400)]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(15, texts[15], "clash"), (None, prose(7, 40), None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def test_token_ids_equal_the_tokenizer():
    ids, whole = TokenIds(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in ["", " ", "a  b   c\n\n  d ", "it's 12 o'clock!\x1f!", "x\u3000y\u00a0 z", "a<|endoftext|>b", prose(8, 50), "\r\n\t end  "]:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(docs):
    rows = pack(docs, VOCABULARY, capacity=128).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    want = []
    for doc, text, _ in corpus():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        start = 0
        while start < len(ids):
            size = len(ids) % 128 or 128 if start == 0 else 128
            size = min(size, len(ids))
            want.append((doc, start, size, zlib.crc32(np.array(ids[start:start + size], "<u4").tobytes())))
            start += size
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.start, r.length, r.ids_crc32)) for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128


def test_plan_is_best_fit_decreasing():
    pick = random.Random(9)
    lengths = sorted((pick.randint(1, 50) for _ in range(700)), reverse=True)
    rooms = []
    for n in lengths:
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(50 - n)
    rows = plan({n: lengths.count(n) for n in set(lengths)}, 50)
    assert max(first + bins for _, _, bins, first, _ in rows) == len(rooms)


def test_fingerprint_rule():
    text = "The QUICK brown fox\tjumps é"
    words = text.encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" ") == 0 and fingerprint("One two") == xxh64_intdigest(b"one two", 42)


def test_fingerprint_of_a_long_text():
    # two shingles in nearly equal number, so that each one counts
    words = [b"b"] * 66000 + [b"a"] * 65000 + [b"b"] * 500 + [b"a"] * 1497
    hashes = np.array([xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)], np.uint64)
    assert fingerprint(b" ".join(words).decode()) == sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 300)
    assert (np.bitwise_count(codeword_index(words) ^ (words >> 11)) <= 3).all()
    for bit in range(23):
        for a, b in zip(nearby_codewords(words, 23), nearby_codewords(words ^ (1 << bit), 23)):
            assert set(a[a >= 0]) & set(b[b >= 0])


def test_near_duplicate_groups(docs):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: fingerprint(t or "") for i, t, _ in corpus()}
    group = {i: i for i in prints}
    order = lambda i: -1 if i is None else i
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b], key=order)
    assert got == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_many_close_fingerprints_form_one_group(spark):
    from cohortkit.llm.simhash import links_by_key

    prints = np.unique(np.random.default_rng(2).integers(0, 1 << 10, 500)).astype(np.uint64)
    a, b = links_by_key(np.zeros(len(prints), np.int32), prints, 3)
    assert len(a) == len(prints) - 1 and (np.bitwise_count(a ^ b) <= 3).all()


def test_repeats_removed(docs):
    seen, want = {}, {}
    for doc, text, _ in sorted(corpus(), key=lambda r: -1 if r[0] is None else r[0]):
        if doc in want:
            continue
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            if seen.setdefault(tuple(words[s:s + 20]), (doc, s)) != (doc, s):
                gone[s:s + 20] = [True] * 20
        want[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(corpus()) and rows[0].asDict().keys() == {"doc_id", "text", "component", "deduplicated"}
    for r in rows:
        assert (r.deduplicated.n_words, r.deduplicated.n_removed, r.deduplicated.text) == want[r.doc_id]


def test_edit_distance():
    assert best_match([1, 2, 3, 4], [9, 1, 2, 3, 4, 9]) == (0, 5)
    assert best_match([1, 2, 3, 4], [9, 1, 7, 3, 4, 9])[0] == 1
    assert best_match([1, 2, 3, 4], [1, 2, 4])[0] == 1 and best_match([1, 2], [])[0] == 2


def test_leaks_with_changed_words(spark):
    item = prose(11, 30)
    changed = item.upper().split()
    changed[3], changed[17] = "X", "Y, Z"
    rows = [(1, prose(12, 40) + " " + " ".join(changed) + "!", ""), (2, item, ""), (3, " ".join(item.split()[:15]), ""), (4, None, ""), (5, "", "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    for at_once in (1, 100):
        found = with_leaks(spark.createDataFrame(rows, SCHEMA), items, items_at_once=at_once).collect()
        assert {r.doc_id: [(m.item_id, m.edits) for m in r.leaks] for r in found} == {1: [(7, 3)] * 2, 2: [(7, 0)] * 2, 3: [], 4: [], 5: []}


def test_short_items_and_texts_without_spaces(spark):
    items = spark.createDataFrame([(1, "Which river crosses Budapest and Vienna?"), (2, "yes"), (3, "\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e00\u4e2a\u57ce\u5e02"),
                                   (4, None)], "item_id long, text string")
    texts = {1: "so: which river crosses budapest, and vienna? yes", 2: "which river crosses Budapest or Vienna? yes",
             3: "\u95ee\u9898\u4e2d\u56fd\u7684\u9996\u90fd\u662f\u54ea\u4e00\u4e2a\u57ce\u5e02\u5417", 4: "\u4e2d\u56fd", 5: "yes"}
    found = with_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), items).collect()
    assert {r.doc_id: [(m.item_id, m.edits) for m in r.leaks] for r in found} == {1: [(1, 0)], 2: [], 3: [(3, 0)], 4: [], 5: []}


def test_language_of_held_out_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    table = spark.read.parquet(root)
    model = train(table.where("doc_id % 2 = 0"))
    judged = table.where("doc_id % 2 = 1").withColumn("j", language_of(model, "text"))
    assert judged.agg(F.avg((F.col("j.lang") == F.col("lang")).cast("double"))).first()[0] > 0.98
    assert judged.where("j.rejected").count() == 0
    assert [model.judge(t) for t in (None, "", "123 !")] == [("und", 0.0, True)] * 3
    assert model.judge("これは日本語の文章です。" * 20)[2]
    assert train(table.limit(0)).judge("text") == ("und", 0.0, True)


def test_texts_in_no_labelled_language_are_rejected(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train(table)
    pick = random.Random(3)
    # made up for the test: random letters and encoded random bytes; then the first article of human rights in Polish and Turkish
    for words in (20, 100, 1000, 3000):
        assert model.judge(" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(words)))[2]
        assert model.judge(base64.b64encode(pick.randbytes(5 * words)).decode())[2]
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    turkish = "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler."
    assert model.judge(polish)[2] and model.judge(turkish)[2]
    assert not any(model.judge(r.text)[2] for r in table.select("text").where("text rlike '[a-z]'").collect())


def test_licences(spark):
    # licence texts quoted for the test, and prose that only sounds like one
    rows = [(1, "Intro. Licensed under the Apache License, Version 2.0 (the \"License\"). You may not use this file except in compliance with the License. "
                "You may obtain a copy of the License at http://x. More.", ""),
            (2, "This work is licensed under CC BY-NC 4.0\n\nReleased under the MIT License", ""), (3, "He has a driving license.", ""), (4, None, ""), (5, "", "")]
    got = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT", "CC-BY-NC"], 3: [], 4: [], 5: []}


def test_longest_match_counts():
    pick = random.Random(5)
    pieces = {bytes([b]) for b in b" abc"} | {"".join(pick.choice("abc") for _ in range(pick.randint(2, 6))).encode() for _ in range(60)} | {b" ab", b" c"}
    tokens = LongestMatch(pieces)
    for _ in range(400):
        word = "".join(pick.choice("abc") for _ in range(pick.randint(0, 30))).encode()
        rest, count = b" " + word, 0
        while rest:
            rest, count = rest[max(n for n in range(1, 8) if rest[:n] in pieces and n <= len(rest)):], count + 1
        assert tokens[word] == count


def test_token_counts_of_odd_rows(docs):
    got = {r.doc_id: r.token_counts for r in count_tokens(docs, VOCABULARY).collect()}
    assert got[3].n_tokens == got[4].n_tokens == got[5].n_words == 0 and got[7].n_words == 2


def test_target_like_documents_score_lower(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).translate(str.maketrans("aeiou", "yyyyy")), "") for i in range(40)] + [(40, None, ""), (41, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.lm_score for r in score_documents(table, table.where("doc_id % 2 = 1 and doc_id < 20")).collect()}
    assert max(got[i].difference for i in range(21, 40, 2)) < min(got[i].difference for i in range(20, 40, 2))
    assert got[40].tokens == 0 and got[41].difference is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not pack(none, VOCABULARY).count() and not near_duplicates(none).count() and not remove_repeats(none).count()
    assert not score_documents(none, none).count() and not count_tokens(none, VOCABULARY).count() and not scan_licences(none).count()
    assert not with_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count()
    assert packing.plan({}, 10) == [] and hashlib
