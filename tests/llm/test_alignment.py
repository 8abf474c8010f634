"""Token alignment against a plain comparison of all byte ranges.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketbars.llm import alignment, byte_pairs
from marketbars.llm.byte_pairs import default_ranks

TEXTS = [
    (1, "An unhappily aligned sentence, with numbers 12345 and naïve café."),
    (2, "An unhappily aligned sentence, with numbers 12345 and naïve café."),
    (3, "  two  spaces\n\nand\ttabs   "), (4, None), (5, ""), (6, " "), (7, "日本語 тест 🙂🙂 \x00\x7f"),
    (8, "▁ is no space"), (9, "<0x41> <s> </s> <unk> <|endoftext|>"), (10, "long text " * 20_000 + "x" * 30_000),
    (None, "an unhappily aligned sentence"), (11, "An unhappily"), (11, "An unhappily"),
]


def byte_tokens():
    """Both tokenizers as functions from a text to ``(id, bytes)``, from the libraries' own vocabularies."""
    a = Tokenizer.from_file(default_ranks().replace(".tiktoken", ".json"))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    letters = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
    b = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())

    def by_a(text):
        e = a.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letters[c] for c in token)) for i, token in zip(e.ids, e.tokens)]

    def by_b(text):
        found = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in found]

    return by_a, by_b


def plain(rows):
    by_a, by_b = byte_tokens()
    links, groups = {}, {}
    for text in {t for _, t in rows if t}:
        a, b = by_a(text), by_b(text)
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
            continue
        spans = []
        for tokens in (a, b):
            at, side = 0, []
            for i, x in tokens:
                side.append((at, at + len(x), i))
                at += len(x)
            spans.append(side)
        first, links[text] = 0, []
        for start, end, i in spans[0]:
            while spans[1][first][1] <= start:
                first += 1
            k = first
            while k < len(b) and spans[1][k][0] < end:
                links[text].append((i, spans[1][k][2]))
                k += 1
        shared, parts, last = {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}, [], 0
        ids = [{e: i for _, e, i in side} for side in spans]
        cut = [sorted(side) for side in ids]
        at = [0, 0]
        for end in sorted(shared):
            part = []
            for side in (0, 1):
                to = cut[side].index(end, at[side]) + 1
                part.append(",".join(str(ids[side][e]) for e in cut[side][at[side] : to]))
                at[side] = to
            parts.append("|".join(part))
        groups[text] = len(a), len(b), len(parts), hashlib.sha256(";".join(parts).encode()).hexdigest()
    count = Counter(pair for _, t in rows for pair in links.get(t, ()))
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    for doc_id, text in rows:
        if text not in links:
            yield doc_id, 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, n_groups, digest = groups[text]
        counts = [(count[pair], highest[pair[1]]) for pair in links[text]]
        yield doc_id, n_a, n_b, n_groups, len(counts), sum(n == most for n, most in counts), sum(n for n, _ in counts), digest


@pytest.mark.parametrize("block", [alignment.BLOCK, 1])
def test_alignment_equals_a_comparison_of_byte_ranges(spark, block):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "'x' as block", "1 as copies", "2 as n_a")
    found = alignment.aligned(docs, default_ranks(), alignment.default_pieces(), block)
    assert Counter(map(tuple, found.collect())) == Counter(plain(TEXTS))
    assert alignment.aligned(docs.where("false"), default_ranks(), alignment.default_pieces()).count() == 0


def test_rank_file_splits_every_character_as_the_full_tokenizer():
    full = Tokenizer.from_file(default_ranks().replace(".tiktoken", ".json"))
    full.encode_special_tokens = True
    bpe = byte_pairs.encoding(default_ranks())
    texts = [f" a{c}b1{c}2.{c}.  {c} {c}{c} \n{c}" for c in map(chr, range(0x3000))]
    assert [e.ids for e in full.encode_batch(texts, add_special_tokens=False)] == [bpe.encode_ordinary(t) for t in texts]
