"""Token alignment against a plain version that reads each text whole."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from estatelake.llm import token_alignment as T

PARTS = ["a", "b", "xin", "chào", " ", "  ", "\n", "\t", "é", "中文", "🙂", "<|endoftext|>", "<s>", "123", "'s", "　", "\x1c",
         "\x85", "​", "z" * 12, " the", " house", "."]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers(folder):
    read = lambda name: open(os.path.join(folder, name), "rb").read()
    return T.Tokenizers(read(T.BYTE_LEVEL_FILE), read(T.PIECE_FILE))


def odd_texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 30))) for _ in range(n)]


def plain_groups(text, first, tokenizers):
    """Groups of (ids of A, ids of B), or [] where a tokenizer does not give the text back."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, tokenizers.b.encode(text)
    names = [tokenizers.b.id_to_piece(i) for i in b]
    in_a = [tokenizers.a.decode_single_token_bytes(i) for i in a]
    in_b = [bytes([int(p[1:-1], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in names]
    if not b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
        return []
    ends_a, ends_b = list(accumulate(map(len, in_a))), list(accumulate(map(len, in_b)))
    groups = defaultdict(lambda: ([], []))
    common = sorted(set(ends_a) & set(ends_b))
    for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
        for i, end in zip(ids, ends):
            groups[next(c for c in common if c >= end)][side].append(i)
    return [groups[c] for c in common]


def plain_result(texts, first, tokenizers):
    found = [plain_groups(t, first, tokenizers) for t in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in found]
    counts = Counter(pair for own in links for pair in set(own))
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in found]
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own), sum(counts[p] == top[p[0]] for p in own),
             sum(counts[p] for p in own), sha256(w.encode()).hexdigest() if w else "") for g, own, w in zip(found, links, written)]


@pytest.fixture(scope="module")
def first(folder):
    made = Tokenizer.from_file(os.path.join(folder, T.BYTE_LEVEL_FILE))
    made.encode_special_tokens = True
    return made


def test_fragments_of_ranges_join_in_any_order(tokenizers):
    draw = random.Random(2)
    for text in odd_texts(1500):
        whole = tuple(p.tobytes() for p in tokenizers.fragment(text))
        assert tuple(p.tobytes() for p in tokenizers.fragments([text, text[:3], text])[2]) == whole
        parts = [tokenizers.fragment(*r) for r in T.text_ranges(text, draw.randint(1, 12))]
        parts = [dict(zip(T.FRAGMENT, (p.tobytes() for p in f))) for f in parts]
        while len(parts) > 1:
            at = draw.randrange(len(parts) - 1)
            parts[at:at + 2] = [T.join_fragments(parts[at:at + 2])]
        assert tuple(parts[0].values()) == whole


@pytest.mark.parametrize("options", [{}, {"long_text": 10}, {"held_counts": 50}])
def test_equals_the_plain_version(spark, folder, first, tokenizers, monkeypatch, options):
    monkeypatch.setattr(T, "SLICE_LINKS", 40)
    texts = [None, "", " ", "a▁b", "same words here", "same words here", *odd_texts(150, 3), " ".join(odd_texts(60, 4))]
    docs = spark.createDataFrame([(None if i == 7 else i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    got = T.align_tokens(docs, folder, **options)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = [(None if i == 7 else i // 2, *r) for i, r in enumerate(plain_result([t or "" for t in texts], first, tokenizers))]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_many_ranges_join_over_several_levels(spark, folder, first, tokenizers, monkeypatch):
    text = " ".join(odd_texts(40, 5))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    cut = T.text_ranges
    monkeypatch.setattr(T, "FAN_IN", 3)
    monkeypatch.setattr(T.text_ranges, "__defaults__", (30,))
    assert len(list(cut(text))) > 9
    assert [tuple(r)[1:] for r in T.align_tokens(docs, folder, long_text=10).collect()] == plain_result([text], first, tokenizers)


def test_an_empty_table_gives_an_empty_result(spark, folder):
    assert T.align_tokens(spark.createDataFrame([], "doc_id long, text string"), folder).collect() == []
