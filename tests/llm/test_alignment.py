"""Token alignment against a plain comparison of all token pairs, on texts made up here."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortkit.llm import alignment
from cohortkit.llm.alignment import Aligner, align

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def made_up(n: int) -> list:
    pick = random.Random(2)
    letters = list("  \n\t\r\x0b ab.,;:!?(){}'s1é€😀　\xa0中x́\x00ﬁ\"*/²")
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(1, 50))) for _ in range(n)]
    return texts + [None, "", " ", "\n", "<|endoftext|> <s> <0x41>", "one▁two", "ends. ", "www.example.org/a.b?c=d", "ünï " * 9, "word " * 5000]


@pytest.fixture(scope="module")
def plain():
    """Tokens, groups and links of one text, by comparing every pair of tokens near each other."""
    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def of(text):
        if not text:
            return None
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text, return_type=int)
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            return None
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, links, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            end = a_ends[i], b_ends[j]
            i, j = i + (end[0] <= end[1]), j + (end[1] <= end[0])
            if end[0] == end[1]:
                groups.append(",".join(map(str, a[first_i:i])) + "|" + ",".join(map(str, b[first_j:j])))
                first_i, first_j = i, j
        return len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()

    return of


def test_words_align_like_whole_texts(plain, monkeypatch):
    monkeypatch.setattr(alignment, "_REMEMBERED", 500)
    aligner, texts = Aligner(*PATHS), made_up(1500)
    for start in range(0, len(texts), 300):
        part = texts[start:start + 300]
        for text, counts, found, links in zip(part, *aligner.block(part)):
            want = plain(text)
            assert found == (want[4] if want else ""), repr(text)
            if want:
                assert counts.tolist() == [*want[:3], len(want[3])]
                assert Counter((x >> 32, x & 0xFFFFFFFF) for x in links.tolist()) == Counter(want[3])


def test_links_are_weighed_over_all_documents(spark, plain, monkeypatch):
    texts = made_up(150)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(5)
    aligned = {i: plain(t) for i, t, _ in rows}
    held = Counter(pair for i, _, _ in rows if aligned[i] for pair in set(aligned[i][3]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = []
    for i, _, _ in rows:
        n_a, n_b, groups, links, digest = aligned[i] or (0, 0, 0, [], "")
        want.append((i, n_a, n_b, groups, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), digest))
    assert sorted(map(tuple, align(docs).collect()), key=str) == sorted(want, key=str)


def test_an_empty_table_stays_empty(spark):
    assert align(spark.createDataFrame([], "doc_id string, text string")).collect() == []
